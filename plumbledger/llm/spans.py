"""Replace the text spans detected by an operator."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def replace_spans(
    text: Column | str, spans: Column | str, replacement: str = ""
) -> Column:
    """Replace each span in the text; `replacement` may reference span fields, e.g. `"<{kind}>"`.

    A span has a `start` and an exclusive `end` in code points. Overlapping spans are merged and use
    the first span's replacement. Null text stays null, and null spans leave the text unchanged.
    """

    def replace_in_row(
        row_text: str | None, row_spans: list[dict] | None
    ) -> str | None:
        if row_text is None or not row_spans:
            return row_text
        parts, cursor = [], 0
        for span in sorted(row_spans, key=lambda span: (span["start"], -span["end"])):
            if span["start"] >= cursor:
                parts += [
                    row_text[cursor : span["start"]],
                    replacement.format_map(span),
                ]
            cursor = max(cursor, span["end"])
        return "".join(parts) + row_text[cursor:]

    def replace_in_batch(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        return pa.array(
            map(replace_in_row, texts.to_pylist(), span_lists.to_pylist()), pa.string()
        )

    return F.arrow_udf(replace_in_batch, "string")(F.make_valid_utf8(text), spans)
