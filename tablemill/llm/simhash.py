"""SimHash fingerprints of word windows, and multi-index hashing to find all matches within a Hamming radius."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablemill.operators.relational import lookup

BLOCKS = 5
BLOCK_BITS = 13


def window_fingerprints(
    rows: DataFrame, keys: Sequence[str], largest: int
) -> DataFrame:
    """Return the ``keys``, ``start`` and ``fingerprint`` of each sliding window of ``size`` words over ``words``.

    The keys must uniquely identify a row, and ``size`` must not exceed ``largest``. A fingerprint bit is set if it
    is set in more than half of the window's word hashes.

    Bit counts are running sums, updated as each word enters and leaves the window, so the cost per window is
    independent of its size. Each 64-bit sum is split into lanes to count several bit positions at once.
    """
    lane_bits = next(bits for bits in (8, 16, 32) if largest < 1 << bits - 1)
    lsb_mask = f"{sum(1 << offset for offset in range(0, 64, lane_bits))}L"
    hashed = rows.select(
        *keys,
        "size",
        F.transform("words", lambda word: F.xxhash64(word)).alias("hashes"),
    )
    window_updates = hashed.selectExpr(
        "*", "posexplode_outer(hashes) AS (place, entering)"
    ).selectExpr(
        *keys,
        "size",
        "place",
        "entering",
        "coalesce(get(hashes, place - size), 0L) AS leaving",
    )
    over_clause = (
        f"OVER (PARTITION BY {', '.join(keys)} ORDER BY place ROWS UNBOUNDED PRECEDING)"
    )
    # Bias each lane so that its second-highest bit is set if and only if its count is a majority.
    bias = f"({(1 << lane_bits - 2) - 1} - size div 2) * {lsb_mask}"
    majority_exprs = []
    for bit in range(lane_bits):
        bit_counts = f"sum((shiftright(entering, {bit}) & {lsb_mask}) - (shiftright(leaving, {bit}) & {lsb_mask})) {over_clause}"
        majority_exprs.append(
            f"shiftleft(shiftright({bit_counts} + {bias}, {lane_bits - 2}) & {lsb_mask}, {bit})"
        )
    windows = window_updates.selectExpr(
        *keys,
        "place - size + 1 AS start",
        f"{' | '.join(majority_exprs)} AS fingerprint",
    )
    return windows.filter("start >= 0")


def within_radius(
    probes: DataFrame, targets: DataFrame, on: str, radius: int, target_rows: int
) -> DataFrame:
    """Join probes to targets on the key ``on`` where ``fingerprint`` is within Hamming ``radius`` of ``target``.

    Each target is indexed under every value that the closest block of a matching probe can have. A pair that
    matches on several blocks is deduplicated by keeping only its first matching block.
    """
    masks = block_probe_masks(radius)
    block_ids = F.explode(F.lit(list(range(BLOCKS))))
    target_blocks = targets.withColumn("block", block_ids).withColumn(
        "error", F.explode(F.lit(masks))
    )
    index = target_blocks.withColumn(
        "bits",
        extract_block(F.col("target"), F.col("block")).bitwiseXOR(F.col("error")),
    )
    probe_blocks = probes.withColumn("block", block_ids).withColumn(
        "bits", extract_block(F.col("fingerprint"), F.col("block"))
    )
    candidates = lookup(
        probe_blocks,
        index.drop("error"),
        [on, "block", "bits"],
        "inner",
        target_rows * BLOCKS * len(masks),
    )

    diff_bits = F.col("fingerprint").bitwiseXOR(F.col("target"))
    matching_blocks = [
        F.when(
            F.bit_count(extract_block(diff_bits, F.lit(block))) <= radius // BLOCKS,
            block,
        )
        for block in range(BLOCKS)
    ]
    return candidates.filter(
        (F.bit_count(diff_bits) <= radius)
        & (F.col("block") == F.coalesce(*matching_blocks))
    ).drop("block", "bits")


def extract_block(fingerprint: Column, block: Column) -> Column:
    """Extract the bits of one of a fingerprint's ``BLOCKS`` blocks."""
    return F.call_function(
        "shiftrightunsigned", fingerprint, block * BLOCK_BITS
    ).bitwiseAND((1 << BLOCK_BITS) - 1)


def block_probe_masks(radius: int) -> list[int]:
    """Return all XOR masks by which the closest blocks of two fingerprints within ``radius`` can differ.

    By the pigeonhole principle, at least one block differs in at most ``radius // BLOCKS`` bits.
    """
    distances = range(radius // BLOCKS + 1)
    return [
        sum(1 << bit for bit in bits)
        for distance in distances
        for bits in combinations(range(BLOCK_BITS), distance)
    ]
