"""Seeded shuffling and exact-size sampling.

Rows are sampled in order of ``ticket``, a hash of the seed and the row's key. Results are therefore
independent of row order and partitioning, and deterministic across task retries.
"""

from collections.abc import Mapping, Sequence

import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from turnwise.functions.literals import text
from turnwise.operators.frames import over, summarize
from turnwise.operators.skew import Lookup
from turnwise.settings import SPLITS

# Hashes are divided into 2**bits buckets: a few per shuffle partition, capped at 2**16.
_EXTRA_BUCKET_BITS = 2
_MAX_BUCKET_BITS = 16


def ticket(namespace: str, seed: int, *key: str) -> str:
    """Build the SQL expression for a row's sampling hash. Namespaces are independent, even with the same seed."""
    return f"xxhash64('{namespace}', {seed}L, {', '.join(key)})"


class BucketedSampler:
    """Ranks each group's rows by hash without sorting a whole group in a single task.

    Rows are bucketed by the leading bits of their hash. ``buckets`` holds each bucket's rank range (first_no
    to last_no, out of group_size). Callers filter it to the buckets they need, and only those are sorted.
    """

    def __init__(
        self, rows: DataFrame, key: str, hash_expr: str, group_cols: Sequence[str] = ()
    ) -> None:
        n_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        bits = min(n_partitions.bit_length() + _EXTRA_BUCKET_BITS, _MAX_BUCKET_BITS)
        self._rows = rows.selectExpr(
            "*",
            f"{hash_expr} AS ticket",
            f"shiftright({hash_expr}, {64 - bits}) AS bucket",
        )
        self._bucket = [*group_cols, "bucket"]
        self._order = f"ticket, {key}"
        self.buckets = _with_running_total(
            self._rows.groupBy(*self._bucket).count(), group_cols
        ).selectExpr(
            *self._bucket,
            "so_far - count AS first_no",
            "so_far - 1 AS last_no",
            "group_size",
        )

    def number(self, buckets: DataFrame, bounded: bool) -> DataFrame:
        """Return the rows in ``buckets`` with ticket, group_size and the zero-based rank ``draw_no``.

        Set ``bounded`` if the bucket count does not grow with the data, to broadcast without a size check.
        """
        if bounded:
            selected = self._rows.join(broadcast(buckets), self._bucket)
        else:
            selected = Lookup.of(buckets, *self._bucket).attach(self._rows, "ticket")
        return selected.selectExpr(
            "* EXCEPT (bucket, first_no, last_no)",
            f"first_no + row_number() {over(self._bucket, self._order)} - 1 AS draw_no",
        )


def shuffle(
    rows: DataFrame, key: str, seed: int, limit: int | None = None
) -> DataFrame:
    """Number the rows in random order as ``draw_no``. If ``limit`` is set, return a sample of that size."""
    sampler = BucketedSampler(rows, key, ticket("shuffle", seed, key))
    if limit is None:
        ranked = sampler.number(sampler.buckets, bounded=True)
    else:
        ranked = sampler.number(
            sampler.buckets.filter(f"first_no < {limit}"), bounded=True
        ).filter(f"draw_no < {limit}")
    return ranked.drop("ticket", "group_size")


def nested_samples(
    rows: DataFrame, key: str, seed: int, sizes: Mapping[str, int]
) -> DataFrame:
    """Return one sample per named size, tagged with ``dataset_size``. Smaller samples are prefixes of larger ones."""
    largest_sample = shuffle(rows, key, seed, max(sizes.values()))
    size_entries = ", ".join(f"{text(name)}, {size}" for name, size in sizes.items())
    exploded = largest_sample.selectExpr(
        "*", f"explode(map({size_entries})) AS (dataset_size, sample_size)"
    )
    return exploded.filter("draw_no < sample_size").drop("sample_size")


def sample_per_label(
    rows: DataFrame,
    key: str,
    seed: int,
    n_per_label: int | str,
    within: Sequence[str] = (),
) -> DataFrame:
    """Sample ``n_per_label`` rows from each label (all rows if it has fewer), numbered by ``draw_no``."""
    sampler = BucketedSampler(rows, key, ticket("label", seed, key), [*within, "label"])
    ranked = sampler.number(
        sampler.buckets.filter(f"first_no < {n_per_label}"), bounded=False
    )
    return ranked.filter(f"draw_no < {n_per_label}").drop("ticket", "group_size")


def mark_sampled_per_label(
    rows: DataFrame,
    key: str,
    seed: int,
    n_per_label: int | str,
    within: Sequence[str] = (),
) -> DataFrame:
    """Return all rows with a ``kept`` flag marking those that ``sample_per_label`` would select.

    Only each label's last sampled row is looked up. The other rows are compared with that cutoff in place.
    """
    group_cols = [*within, "label"]
    hash_expr = ticket("label", seed, key)
    sort_key = f"struct({hash_expr} AS ticket, {key})"
    cutoff_rank = f"least({n_per_label}, group_size) - 1"
    sampler = BucketedSampler(rows.select(*group_cols, key), key, hash_expr, group_cols)
    candidates = sampler.number(
        sampler.buckets.filter(f"{cutoff_rank} BETWEEN first_no AND last_no"),
        bounded=False,
    )
    cutoffs = Lookup.of(
        candidates.filter(f"draw_no = {cutoff_rank}").selectExpr(
            *group_cols, f"{sort_key} AS cut"
        ),
        *group_cols,
    )
    with_cutoff = cutoffs.attach(rows, key, "left")
    return with_cutoff.selectExpr(
        "* EXCEPT (cut)", f"({sort_key} <= cut) IS TRUE AS kept"
    )


def equalize(rows: DataFrame, key: str, seed: int) -> DataFrame:
    """Downsample every label to the row count of the rarest label."""
    labeled = rows.filter("label IS NOT NULL")
    min_count = summarize(
        labeled.groupBy("label").count(), [], "coalesce(min(count), 0)"
    ).first()[0]
    return sample_per_label(labeled, key, seed, min_count)


def mark_equalized(
    rows: DataFrame, key: str, seed: int, counts: DataFrame | None = None
) -> DataFrame:
    """Add a ``kept`` flag that downsamples every label to the size of the rarest label in its split.

    Pass precomputed ``counts`` (split, label, count) to avoid a scan. They must sum to the counts in ``rows``.
    """
    counts = (
        rows.selectExpr("split", "label", "1 AS count") if counts is None else counts
    )
    totals = summarize(counts, ["split", "label"], "sum(count) AS count")
    min_counts = summarize(
        totals, [], *(f"min(count) FILTER (WHERE split = '{name}')" for name in SPLITS)
    ).first()
    cases = " ".join(
        f"WHEN '{name}' THEN {count or 0}" for name, count in zip(SPLITS, min_counts)
    )
    return mark_sampled_per_label(
        rows, key, seed, f"CASE split {cases} END", within=["split"]
    )


def _with_running_total(counts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Add the running total so_far and group_size to bucket counts (at most 2**_MAX_BUCKET_BITS rows per group)."""
    if group_cols:
        return counts.selectExpr(
            "*",
            f"sum(count) {over(group_cols, 'bucket')} so_far",
            f"sum(count) {over(group_cols)} group_size",
        )
    histogram = counts.toArrow().sort_by("bucket")
    cumulative = histogram.append_column(
        "so_far", pc.cumulative_sum(histogram["count"])
    )
    total = pc.sum(histogram["count"], min_count=0).as_py()
    return counts.sparkSession.createDataFrame(cumulative).selectExpr(
        "*", f"{total}L AS group_size"
    )
