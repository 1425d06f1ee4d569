"""Extract the visible text from HTML pages, preserving its layout."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame

from cartwheel.llm.arrays import as_list
from cartwheel.llm.html_layout import render
from cartwheel.llm.html_tree import Tree
from cartwheel.llm.tasks import with_text_fields


def extract_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """Add or replace the `title` and `text` columns in a single pass without a shuffle.

    `text` contains all visible content, including navigation. Paragraphs are separated by blank lines, list items have
    markers and indentation, and table cells are aligned in columns.

    Null or empty HTML produces empty text, and `title` is null if the page has none. Malformed markup is repaired, and
    pages are never truncated, regardless of length or nesting depth. Rows are processed independently, so duplicates
    are preserved and empty input produces an empty DataFrame.
    """
    return with_text_fields(pages, html_col, _render_pages, "title string, text string")


def _render_pages(pages: pa.Array) -> dict[str, list]:
    rendered = [(tree.title, render(tree)) for tree in map(Tree, as_list(pages))]
    return {
        "title": [title for title, _ in rendered],
        "text": [text for _, text in rendered],
    }
