"""Quality rules: measures of a whole text held against a table of limits.

Everything is one projection of SQL functions; no row leaves the JVM.  The least
share of stop words is asked of texts in Latin script alone, and the list covers
the larger languages written in it; add those of others that you expect."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLANKS = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 5

# Frequent function words of English, German, French, Spanish, Italian, Portuguese, Dutch, Polish and Swedish.
STOP_WORDS = """
the of and to in a is that it for on was as be with by this are at from
der die das und in den von zu ist mit sich auf für nicht ein eine als auch es an
le la les de des du et un une est que qui dans en pour par sur pas au il
el la los las de y en un una que se del por con para es no al lo su
il lo la di e che in un una per non con del si sono
o a os as de e que do da em um uma para com não
de het een en van ik te dat die in is op niet zijn met
i w z na nie się że do to jest od po jak za co
och att det i en som på är av för med till den inte om
""".split()


class Rule(NamedTuple):
    """``part`` must be from ``low`` to ``high`` (if given) times ``whole``, both
    rounded to whole counts in the text's favour; part and whole are measures."""

    name: str
    part: str
    whole: str
    low: float
    high: float | None = None


RULES = (
    Rule("word length", "word_chars", "n_words", 2, 14),
    Rule("symbols to words", "n_symbols", "n_words", 0, 0.1),
    Rule("exclamations to words", "n_exclamations", "n_words", 0, 0.3),
    Rule("stop words to words", "n_stop_words", "n_words", 0, 0.8),
    Rule("stop words in Latin script", "n_stop_words", "n_latin_words", 0.02),
    Rule("repeated lines to lines", "n_dup_lines", "n_lines", 0, 0.4),
)


def _repeated_words(words: Column) -> Column:
    """Words inside any window of five words that the text holds twice."""

    def covered(windows: Column) -> Column:
        placed = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        starts = F.transform(
            F.array(placed),
            lambda all_: F.filter(
                all_, lambda x, k: F.get(all_, k - 1)["h"].eqNullSafe(x["h"]) | F.get(all_, k + 1)["h"].eqNullSafe(x["h"])
            ),
        )[0]
        return F.aggregate(
            F.array_sort(F.transform(starts, lambda x: x["i"])),
            F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")),
            lambda seen, i: F.struct(
                (i + WINDOW).alias("end"), (seen["n"] + i + WINDOW - F.greatest(i, seen["end"])).alias("n")
            ),
            lambda seen: seen["n"],
        )

    starts = F.sequence(F.lit(0), F.size(words) - WINDOW)
    windows = F.transform(starts, lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(WINDOW))))
    counted = F.transform(
        F.array(windows), lambda w: F.when(F.size(F.array_distinct(w)) < F.size(w), covered(w)).otherwise(0)
    )[0]
    return F.when(F.size(words) > WINDOW, counted).otherwise(0)


def measures(text: Column) -> Column:
    """Struct of the counts that the rules use; a null text counts as empty."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(BLANKS)) != "")

    def counts(words: Column, lines: Column) -> Column:
        # Latin letters mostly take one byte each, those of other scripts two or more.
        latin = 3 * (F.octet_length(text) - F.char_length(text)) < F.char_length(text)
        stops = F.filter(words, lambda w: F.lower(w).isin(*sorted(set(STOP_WORDS))))
        columns = {
            "n_words": F.size(words),
            "n_latin_words": F.when(latin, F.size(words)).otherwise(0),
            "word_chars": F.char_length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(text, F.lit(f"[{SYMBOLS}]")),
            "n_exclamations": F.octet_length(text) - F.octet_length(F.replace(text, F.lit("!"), F.lit(""))),
            "n_stop_words": F.size(stops),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _repeated_words(words),
        }
        return F.struct(*(c.cast("long").alias(name) for name, c in columns.items()))

    words = F.array_remove(F.split(text, r"[ \t-\r]+"), "")
    bound = F.array(F.struct(words.alias("words"), lines.alias("lines")))
    return F.transform(bound, lambda x: counts(x["words"], x["lines"]))[0]


def base_failed(m: Column) -> Column:
    """Fewer than 10 words, or over a fifth of them in repeated windows."""
    return (m["n_words"] < 10) | (100 * m["n_repeat_words"] > 20 * m["n_words"])


def passes(m: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """Whether the measures keep within every rule; an empty whole passes."""
    verdict = F.lit(True)
    for rule in rules:
        part, whole = m[rule.part], m[rule.whole]
        verdict = verdict & (part >= F.floor(rule.low * whole))
        if rule.high is not None:
            verdict = verdict & (part <= F.ceil(rule.high * whole))
    return verdict


def judged(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``doc_id`` of every row with its measures, ``base_failed`` and ``kept``."""
    measured = docs.select("doc_id", measures(F.col("text")).alias("m"))
    failed = base_failed(F.col("m"))
    return measured.select(
        "doc_id", "m.*", failed.alias("base_failed"), (~failed & passes(F.col("m"), rules)).alias("kept")
    )


def keep_good(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The rows whose text passes the base rules and the table, unchanged."""
    m = measures(F.col("text"))
    verdict = F.transform(F.array(m), lambda m: ~base_failed(m) & passes(m, rules))[0]
    return docs.where(verdict)
