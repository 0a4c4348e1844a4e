"""Remove boilerplate lines shared by many documents, such as menus, banners and licence notices, in pure Spark SQL."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    length,
    lit,
    lower,
    octet_length,
    posexplode,
    sequence,
    sha2,
    size,
    split,
    substring,
    transform,
    translate,
    unhex,
    when,
    xxhash64,
)

from inkledger.llm.frames import (
    pack_columns,
    checkpoint_and_release_shuffle,
    unpack_columns,
    sanitize_text,
)
from inkledger.operators.joins import lookup_join

_ASCII_WHITESPACE = " \t\n\x0b\x0c\r"


def _line_hash(trimmed_line: Column) -> Column:
    """Return the first 128 bits of the ASCII-lowercased line's SHA-256. A 64-bit hash would collide at 10^12 lines."""
    is_ascii = octet_length(trimmed_line) == length(trimmed_line)
    key = when(is_ascii, lower(trimmed_line)).otherwise(
        translate(trimmed_line, ascii_uppercase, ascii_lowercase)
    )
    return unhex(substring(sha2(key, 256), 1, 32))


def _find_positions_to_drop(
    texts: DataFrame, min_chars: int, min_documents: int
) -> DataFrame:
    """Return ``id``, ``version`` and the ``dropped`` line positions for each text that has lines to remove."""
    trimmed_line = btrim("line", lit(_ASCII_WHITESPACE))
    lines = checkpoint_and_release_shuffle(
        texts.select(
            "id", "version", posexplode(split("text", "\n")).alias("position", "line")
        )
        .filter(length(trimmed_line) >= min_chars)
        .select("id", "version", "position", _line_hash(trimmed_line).alias("hash"))
    )
    common_lines = (
        lines.select("hash", "id")
        .distinct()
        .groupBy("hash")
        .agg(count("*").alias("documents"), F.max("id").alias("keeper"))
        .filter(col("documents") >= min_documents)
    )
    return (
        lookup_join(
            lines,
            common_lines,
            "hash",
            "inner",
            where=~col("id").eqNullSafe(col("keeper")),
        )
        .groupBy("id", "version")
        .agg(collect_set("position").alias("dropped"))
    )


def drop_common_lines(
    docs: DataFrame,
    *,
    min_chars: int = 20,
    min_documents: int = 3,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Remove lines that occur in at least ``min_documents`` documents, and add ``n_lines`` and ``n_dropped``.

    Lines are split on line feeds and compared after trimming ASCII whitespace and lowercasing A-Z. Lines shorter than
    ``min_chars`` code points are always kept. Among documents sharing a common line, the one with the largest id keeps
    all its occurrences.

    Only hashes and positions are aggregated, with map-side partial aggregation, and AQE handles join skew from very
    frequent lines. The texts are shuffled at most once, to join them with the positions to drop.

    All input rows are returned. Null or empty text counts as one empty line, and a text with all lines removed becomes
    empty. Rows with the same id count as one document but each retains its own text. Null is treated as the smallest id.
    """
    join_keys = {"id": col(key), "version": xxhash64(col(text))}
    texts = pack_columns(docs, **join_keys, text=sanitize_text(text))
    positions_to_drop = _find_positions_to_drop(texts, min_chars, min_documents)
    joined_df = lookup_join(
        pack_columns(docs, **join_keys),
        positions_to_drop,
        ["id", "version"],
        match_nulls=True,
    ).select(
        "row",
        split(sanitize_text(f"row.{text}"), "\n").alias("lines"),
        coalesce("dropped", array()).alias("dropped"),
    )
    positions_to_keep = array_except(sequence(lit(0), size("lines") - 1), "dropped")
    return unpack_columns(
        joined_df,
        **{
            text: array_join(
                transform(positions_to_keep, lambda position: col("lines")[position]),
                "\n",
            )
        },
        n_lines=size("lines").cast("long"),
        n_dropped=size("dropped").cast("long"),
    )
