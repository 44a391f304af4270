"""Deal rows into shards of near equal size by a histogram sort."""

from __future__ import annotations

from bisect import bisect_right
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gigstar.llm.names import free_names
from gigstar.llm.storage import written

#: Sort keys have this many bits, so that they are never negative.
KEY_BITS = 63

#: Each round splits a range of keys into this many bits' worth of probes.
ROUND_BITS = 7


def copies_together(text: Column, row_id: Column) -> Column:
    """A sort key that puts equal texts side by side, in an order that their ids decide."""
    high = F.shiftrightunsigned(F.xxhash64(text), 33)
    return F.shiftleft(high, 32).bitwiseOR(F.shiftrightunsigned(F.xxhash64(row_id), 32))


def find_splitters(rows: DataFrame, parts: int, tolerance: int, key: str = "key", size: str = "size") -> list[int]:
    """Keys that cut the rows into ``parts`` ranges whose sizes miss the mean by ``tolerance`` at most.

    Each round adds up the exact size of the rows below every probe, keeps
    for each wanted cut the one range of keys that holds it, and probes that range
    more finely in the next round. The driver sees at most ``parts`` *
    2**ROUND_BITS sums a round. Part ``i`` has the keys from splitter ``i - 1``
    up to, but without, splitter ``i``. Rows with equal keys stay together.
    """
    shift = KEY_BITS - ROUND_BITS
    cells = {r[0]: r[1] for r in rows.groupBy(F.shiftright(key, shift)).agg(F.sum(size)).collect()}
    total = sum(cells.values())
    ranges = {0: (0, cells)}  # by range of the round before: what lies below it, and the sizes of its cells
    wanted = {i: 0 for i in range(1, parts)}
    found: dict[int, int] = {}
    while wanted:
        inside: dict[int, tuple[int, int]] = {}
        for i, held in list(wanted.items()):
            below, cells = ranges[held]
            names = sorted(cells)
            sums = [below, *accumulate((cells[n] for n in names), initial=below)][1:]
            target = total * i / parts
            k = min(max(bisect_right(sums, target) - 1, 0), len(names) - 1) if names else 0
            if not names:
                found[i] = 0
            elif min(target - sums[k], sums[k + 1] - target) <= tolerance or shift == 0:
                found[i] = (names[k] + (sums[k + 1] - target < target - sums[k])) << shift
            else:
                inside[i] = (names[k], sums[k])
        wanted = {i: cell for i, (cell, _) in inside.items()}
        if wanted:
            shift, before = max(shift - ROUND_BITS, 0), shift
            cell = F.shiftright(key, before)
            sums = rows.filter(cell.isin(*set(wanted.values()))).groupBy(cell.alias("cell"), F.shiftright(key, shift).alias("probe")).agg(F.sum(size).alias("size"))
            ranges = {cell: (below, {}) for cell, below in inside.values()}
            for r in sums.collect():
                ranges[r["cell"]][1][r["probe"]] = r["size"]
    return [found[i] for i in range(1, parts)]


def part_of(key: str, splitters: list[int]) -> Column:
    """How many splitters are at most the key, by binary search."""
    if not splitters:
        return F.lit(0)
    bounds = ", ".join(f"{s}L" for s in splitters)
    steps = ", ".join(str(1 << k) for k in reversed(range(len(splitters).bit_length())))
    return F.expr(f"aggregate(array({steps}), 0, (at, step) -> if(at + step <= {len(splitters)} and array({bounds})[least(at + step, {len(splitters)}) - 1] <= `{key}`, at + step, at))")


def histogram_sort(rows: DataFrame, shards: int, key: str = "key", size: str = "size", part_rows: int = 1_000_000) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (0, 1, ... within each shard), in the order of ``key``.

    ``key`` is a non-negative long; ``size`` a non-negative long. The sizes of
    shards differ from their mean by a thousandth, or by the size of the rows
    of one key if that is more. Shards are made of parts of about
    ``part_rows`` rows, and each part is sorted by a task of its own after one
    exchange; so no task handles a whole shard of a large table.

    Null keys count as 0 and null sizes as 0. An empty table gives an empty
    result. Repeated rows each get a slot. All columns are kept, but for
    earlier ones named ``shard`` or ``slot``, which are replaced.
    """
    rows = rows.drop("shard", "slot")
    rows = written(rows.withColumns({key: F.coalesce(key, F.lit(0)), size: F.coalesce(size, F.lit(0))}), "sort-keys")
    n, total = rows.agg(F.count("*"), F.coalesce(F.sum(size), F.lit(0))).first()
    pieces = max(1, -(-n // (shards * part_rows)))
    splitters = find_splitters(rows, shards * pieces, total // (shards * pieces * 1000), key, size)
    part, before, within = free_names(rows.columns, "part", "before", "within")
    parts = rows.withColumn(part, part_of(key, splitters))
    starts = parts.groupBy(part).agg(F.count("*").alias("n")).withColumn("shard", F.floor(F.col(part) / pieces).cast("int"))
    starts = starts.select(part, "shard", (F.sum("n").over(Window.partitionBy("shard").orderBy(part)) - F.col("n")).alias(before))
    number = F.row_number().over(Window.partitionBy(part).orderBy(key, *[c for c in rows.columns if c != key and rows.schema[c].dataType.typeName() != "map"]))
    numbered = parts.withColumn(within, number).join(F.broadcast(starts), part)  # one row per part
    return numbered.select(*(F.col(c) for c in rows.columns), "shard", (F.col(before) + F.col(within) - 1).alias("slot"))
