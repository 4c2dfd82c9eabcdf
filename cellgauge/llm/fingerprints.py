"""Document fingerprints as invertible Bloom lookup tables (Goodrich and Mitzenmacher, 2011).

Each paragraph's digest is added to three cells of the table (IBLT). Subtracting the tables of two
versions cancels shared digests, and peeling the pure (single-digest) cells recovers the rest.
Everything here is a column expression, so it needs no shuffle and no Python on the executors.

A paragraph is a non-blank line with surrounding whitespace trimmed. Paragraph order and duplicates
are ignored. Null text is treated as empty, and texts are never truncated.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_remove,
    array_repeat,
    btrim,
    coalesce,
    concat,
    concat_ws,
    flatten,
    get,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    try_divide,
    when,
    xxhash64,
)

from cellgauge.functions.columns import column

NUM_HASHES = 3
# Cells per hash function in a fingerprint. Usually enough to decode up to 25 differing paragraphs.
WIDTH = 16

_RETRY_WIDTHS = [WIDTH * 4**retry for retry in range(1, 13)]
_PEELING_PASSES = 64
_CELL_FIELDS = {"cell": "int", "count": "int", "digests": "bigint", "checks": "int"}


def fingerprint(text: Column) -> Column:
    """Serialize a text's paragraph count and non-empty IBLT cells into at most about 2 kB."""

    def serialize(digests: Column) -> Column:
        cells = transform(
            _build_iblt(digests, lit(WIDTH)),
            lambda cell: concat_ws(":", *map(cell.getField, _CELL_FIELDS)),
        )
        return concat_ws(" ", size(digests).cast("string"), cells)

    return _let(paragraph_digests(text), serialize)


def paragraph_digests(text: Column) -> Column:
    """Return the 64-bit digests of a text's distinct paragraphs."""
    lines = split(coalesce(text, lit("")), "\n")
    paragraphs = array_remove(
        transform(lines, lambda line: btrim(line, lit(" \t\r"))), ""
    )
    return array_distinct(transform(paragraphs, lambda paragraph: xxhash64(paragraph)))


def difference(
    old: Column, new: Column, texts: tuple[Column, Column] | None = None
) -> Column:
    """Compare two fingerprints, returning ``removed``, ``added``, ``cells`` and ``likeness``.

    ``removed`` and ``added`` list paragraph digests, and ``cells`` is the size of the decoded
    table. ``likeness`` is the Jaccard similarity of the paragraphs, or 1 for two empty texts.
    If the difference is too large to decode from the fingerprints, the tables are rebuilt from
    ``texts``, four times larger on each retry. Without ``texts``, the result is null in that case.
    """
    width = lit(WIDTH)
    decoded = _peel(_subtract_iblts(_parse_cells(old), _parse_cells(new)), width)
    if texts:
        decoded = coalesce(
            decoded,
            _let(array(*map(paragraph_digests, texts)), _retry_with_larger_tables),
        )

    def add_similarity(result: Column) -> Column:
        old_count = substring_index(old, " ", 1).cast("int")
        similarity = try_divide(
            old_count - size(result["removed"]), old_count + size(result["added"])
        )
        return result.withField("likeness", coalesce(similarity, lit(1.0)))

    return _let(decoded, add_similarity)


def compare_versions(versions: DataFrame, old_col: str, new_col: str) -> DataFrame:
    """Add the fingerprints of two text columns and their :func:`difference` struct.

    Each row is compared independently, including duplicates. Existing ``old_fingerprint``,
    ``new_fingerprint`` and ``difference`` columns are overwritten.
    """
    texts = column(old_col), column(new_col)
    fingerprints = fingerprint(texts[0]), fingerprint(texts[1])
    diff = _let(array(*fingerprints), lambda pair: difference(pair[0], pair[1], texts))
    return versions.withColumns(
        {
            "old_fingerprint": fingerprints[0],
            "new_fingerprint": fingerprints[1],
            "difference": diff,
        }
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, no matter how often ``body`` references it."""
    return transform(array(value), body)[0]


def _build_cell(*values: Column) -> Column:
    return struct(
        *[
            v.cast(dtype).alias(name)
            for v, (name, dtype) in zip(values, _CELL_FIELDS.items())
        ]
    )


def _parse_cells(serialized: Column) -> Column:
    fields = transform(
        F.slice(split(serialized, " "), 2, NUM_HASHES * WIDTH),
        lambda cell: split(cell, ":"),
    )
    return transform(
        fields,
        lambda values: _build_cell(*[values[i] for i in range(len(_CELL_FIELDS))]),
    )


def _digest_to_cells(digest: Column, count: Column, width: Column) -> Column:
    """Return the cell updates for a digest, one in each hash function's subtable."""
    indices = [
        i * width + pmod(xxhash64(digest, width + i), width) for i in range(NUM_HASHES)
    ]
    return array(
        *[_build_cell(index, count, digest, F.hash(digest)) for index in indices]
    )


def _build_iblt(digests: Column, width: Column) -> Column:
    return _sum_cells(
        flatten(
            transform(digests, lambda digest: _digest_to_cells(digest, lit(1), width))
        )
    )


def _subtract_iblts(old: Column, new: Column) -> Column:
    negated = transform(
        new, lambda c: _build_cell(c["cell"], -c["count"], c["digests"], c["checks"])
    )
    return _sum_cells(concat(old, negated))


def _sum_cells(updates: Column) -> Column:
    """Aggregate updates by cell. Empty cells are omitted, so wider tables add no cost."""

    def merge(acc: Column, update: Column) -> Column:
        xor_fields = [
            acc[name].bitwiseXOR(update[name]) for name in ("digests", "checks")
        ]
        return _build_cell(acc["cell"], acc["count"] + update["count"], *xor_fields)

    def aggregate_by_cell(sorted_updates: Column) -> Column:
        def is_boundary(index: Column) -> Column:
            return ~get(sorted_updates, index)["cell"].eqNullSafe(
                get(sorted_updates, index - 1)["cell"]
            )

        def sum_range(start: Column, stop: Column) -> Column:
            return aggregate(
                F.slice(sorted_updates, start + 2, stop - start - 1),
                sorted_updates[start],
                merge,
            )

        return _let(
            F.filter(sequence(lit(0), size(sorted_updates)), is_boundary),
            lambda bounds: transform(
                F.slice(bounds, 2, size(bounds)),
                lambda stop, i: sum_range(bounds[i], stop),
            ),
        )

    cells = _let(sort_array(updates), aggregate_by_cell)
    return F.filter(cells, lambda cell: (cell["digests"] != 0) | (cell["count"] != 0))


def _peel(cells: Column, width: Column) -> Column:
    """Decode a difference IBLT by peeling pure cells. Return null if decoding is incomplete."""

    def is_pure(cell: Column) -> Column:
        return (F.abs(cell["count"]) == 1) & (F.hash(cell["digests"]) == cell["checks"])

    def build_state(table: Column, removed: Column, added: Column) -> Column:
        pure_cells = F.filter(table, is_pure)
        fields = {
            "table": table,
            "pure": pure_cells,
            "removed": removed,
            "added": added,
        }
        return struct(*[value.alias(name) for name, value in fields.items()])

    def extract_digests(pure_cells: Column, count: int) -> Column:
        return array_distinct(
            F.filter(pure_cells, lambda cell: cell["count"] == count)["digests"]
        )

    def build_inverse_updates(digests: Column, count: int) -> Column:
        return flatten(
            transform(
                digests, lambda digest: _digest_to_cells(digest, lit(-count), width)
            )
        )

    def peel_once(state: Column, _: Column) -> Column:
        def remove_digests(digests: Column) -> Column:
            remaining = _sum_cells(
                concat(
                    state["table"],
                    build_inverse_updates(digests[0], 1),
                    build_inverse_updates(digests[1], -1),
                )
            )
            removed = concat(state["removed"], digests[0])
            added = concat(state["added"], digests[1])
            return _let(remaining, lambda table: build_state(table, removed, added))

        digests = array(
            extract_digests(state["pure"], 1), extract_digests(state["pure"], -1)
        )
        return when(size(state["pure"]) == 0, state).otherwise(
            _let(digests, remove_digests)
        )

    def finalize(state: Column) -> Column:
        fields = [sort_array(state[name]).alias(name) for name in ("removed", "added")]
        return when(
            size(state["table"]) == 0,
            struct(*fields, (NUM_HASHES * width).alias("cells")),
        )

    empty_digests = array().cast("array<bigint>")
    initial_state = _let(
        cells, lambda table: build_state(table, empty_digests, empty_digests)
    )
    return aggregate(
        array_repeat(lit(0), _PEELING_PASSES), initial_state, peel_once, finalize
    )


def _retry_with_larger_tables(versions: Column) -> Column:
    """Decode the difference of two digest arrays, trying larger tables until one succeeds."""
    old, new = versions[0], versions[1]

    def try_decode(result: Column, width: Column) -> Column:
        may_fit = F.abs(size(old) - size(new)) <= NUM_HASHES * width
        decoded = _peel(
            _subtract_iblts(_build_iblt(old, width), _build_iblt(new, width)), width
        )
        return when(result.isNull() & may_fit, decoded).otherwise(result)

    null_result = lit(None).cast(
        "struct<removed:array<bigint>,added:array<bigint>,cells:int>"
    )
    return aggregate(lit(_RETRY_WIDTHS), null_result, try_decode)
