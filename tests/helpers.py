"""Loading test tables into plain Python for the brute-force checks."""

import pyarrow.parquet as pq


def rows(root, name):
    return pq.read_table(f"{root}/{name}.parquet").to_pylist()


def line_files(root):
    return {
        n: [(r["line_no"], r["line"]) for r in rows(root, f"{n}_lines")]
        for n in ("emotion", "hashtag", "polarity", "affect")
    }


def track_rows(root):
    return [(r["track_id"], r["phrase"], r["mode"], r["active"]) for r in rows(root, "tracks")]
