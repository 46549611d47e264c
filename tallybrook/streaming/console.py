"""Print the first rows of a job's result to the console after every batch."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, Row

MAX_CELL_CHARACTERS = 40


class PrintedRow(NamedTuple):
    batch_id: int
    place: int
    row: Row
    more_rows: bool
    line: str


@dataclass(frozen=True)
class Console:
    """Prints up to ``rows`` rows of each result and calls ``on_row`` for each printed row."""

    rows: int = 20
    on_row: Callable[[PrintedRow], object] | None = None

    def __call__(self, result_df: DataFrame, batch_id: int) -> None:
        fetched_rows = result_df.take(self.rows + 1)
        shown_rows = fetched_rows[: self.rows]
        has_more = len(fetched_rows) > self.rows
        cells = [
            result_df.columns,
            *([_format_cell(value) for value in row] for row in shown_rows),
        ]
        widths = [max(map(len, column)) for column in zip(*cells, strict=True)]
        header, *lines = (
            f"| {' | '.join(map(str.ljust, row, widths))} |" for row in cells
        )
        footer = [f"only the first {self.rows} rows are shown"] if has_more else []
        print(f"Batch {batch_id}", header, *lines, *footer, "", sep="\n", flush=True)
        if self.on_row:
            for row_number, (row, line) in enumerate(
                zip(shown_rows, lines, strict=True), start=1
            ):
                self.on_row(PrintedRow(batch_id, row_number, row, has_more, line))


def _format_cell(value: object) -> str:
    text = "NULL" if value is None else str(value)
    text = text if text.isprintable() else repr(text)
    return (
        text
        if len(text) <= MAX_CELL_CHARACTERS
        else f"{text[: MAX_CELL_CHARACTERS - 3]}..."
    )
