"""Bounded samples of labelled rows to learn from."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Rows picked by their hash for each row wanted, so that chance rarely leaves too few.
SPARE = 1.5
# A label with fewer short texts than this share of those wanted gets its shortest long ones too.
FEW = 0.1


def sample_per_label(rows: DataFrame, label: str, most: int, key: str) -> DataFrame:
    """At most ``most`` rows of each non-null value of ``label``, picked by a hash of ``key``.

    The same rows always give the same sample. Labels are counted first; then each
    row is picked or not by its own hash, with a chance that fits its label's
    count. So only about as many rows as are wanted are ranked, however many
    there are, and other columns are read only for those.
    """
    labelled = rows.where(F.col(label).isNotNull())
    shares = {row[label]: SPARE * most / row["count"] for row in labelled.groupBy(label).count().collect()}
    if not shares:
        return rows.limit(0)
    share = F.create_map(*[F.lit(part) for item in sorted(shares.items()) for part in item])
    hashed = labelled.withColumn("_hash", F.xxhash64(key))
    picked = hashed.where(F.shiftrightunsigned("_hash", 11) / float(1 << 53) < F.try_element_at(share, F.col(label)))
    place = F.row_number().over(Window.partitionBy(label).orderBy("_hash"))
    return picked.withColumn("_place", place).where(F.col("_place") <= most).drop("_hash", "_place")


def sample_short_texts(rows: DataFrame, label: str, most: int, key: str, size: str, longest: int) -> DataFrame:
    """At most ``most`` rows of each label whose text, of ``size`` characters, has 1 to ``longest``.

    They are drawn as by :func:`sample_per_label`. A label with few such texts, or
    none, also gets the shortest of its longer ones, until these have together
    what the sample could hold, but one at least. So no label with a text is missing.
    """
    usable = rows.where(F.col(label).isNotNull() & (F.col(size) > 0))
    short, few = F.col(size) <= longest, max(1, int(most * FEW))
    counts = usable.groupBy(label).agg(F.count_if(short).alias("short"), F.count_if(~short).alias("long")).collect()
    drawn = sample_per_label(usable.where(short), label, most, key)
    lacking = [row[label] for row in counts if row.short < few and row.long]
    if not lacking:
        return drawn
    order = Window.partitionBy(label).orderBy(size, F.xxhash64(key))
    shortest = usable.where(~short & F.col(label).isin(lacking)).withColumn("_place", F.row_number().over(order)).where(F.col("_place") <= few)
    before = F.sum(size).over(Window.partitionBy(label).orderBy("_place")) - F.col(size)
    return drawn.unionByName(shortest.withColumn("_before", before).where(F.col("_before") < most * longest).drop("_place", "_before"))
