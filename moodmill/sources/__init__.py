"""Readers for the job's inputs: post tables and streams, and raw line files."""

from moodmill.sources.tables import (
    POSTS_SCHEMA,
    read_posts,
    read_table,
)
from moodmill.sources.lines import read_line_file

__all__ = ["POSTS_SCHEMA", "read_posts", "read_table", "read_line_file"]
