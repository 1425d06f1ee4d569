"""Helpers for writing small raw and cleaned CSV files with synthetic test data."""

from __future__ import annotations

from pathlib import Path

from cartwheel.plans.cleaning import Folders
from cartwheel.schemas import RAW_COLUMNS


def put(folder: str, name: str, *lines: str) -> None:
    path = Path(folder, name)
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines))


def write_raw_file(folders: Folders, name: str, *product_ids: object) -> None:
    """Write a raw CSV file with one event per product ID.

    The price is null, so these rows never match an existing fact and a duplicate load is detectable.
    """
    put(
        folders.raw,
        name,
        ",".join(RAW_COLUMNS),
        *(f"2024-05-01 10:00:00 UTC,view,{p},3,a.b,,,7,s" for p in product_ids),
    )


def write_cleaned_file(folders: Folders, name: str, *product_ids: object) -> None:
    put(
        folders.cleaned,
        name,
        "header",
        *(f"2024-05-01 10:00:00,view,{p},3,null,1.5,7,s" for p in product_ids),
    )
