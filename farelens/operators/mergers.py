"""Screen two-carrier mergers for excessive metro pair concentration using the Herfindahl-Hirschman Index (HHI)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelens.functions.arithmetic import pax_per_day
from farelens.keys import METRO_PAIR_KEY
from farelens.operators.facts import aggregate_traffic
from farelens.operators.lookup import join_lookup
from farelens.storage import materialize

MERGER_KEY = ("carrier_a", "carrier_b")


def merger_screen(
    facts: DataFrame,
    min_pax_day: float = 10.0,
    max_hhi: int = 1800,
    max_rise: int = 100,
) -> DataFrame:
    """Return each merger and metro pair where HHI would rise by more than ``max_rise`` and end above ``max_hhi``.

    The HHI increase is 20000 times the product of the two shares. With the default threshold, the larger share must
    therefore exceed 7% and the smaller 0.5%, so at most 14 carriers are paired with at most 199, regardless of how
    many serve the metro pair. The HHI thresholds are checked using decimal arithmetic.
    """
    pair_window = Window.partitionBy(*METRO_PAIR_KEY)
    metro_pairs = (
        aggregate_traffic(
            facts.repartition(*METRO_PAIR_KEY), *METRO_PAIR_KEY, "carrier"
        )
        .filter("passengers > 0")
        .withColumn("size", F.col("passengers").cast("decimal(18, 4)"))
        .withColumns(
            {
                "total": F.sum("size").over(pair_window).cast("decimal(18, 4)"),
                "squares": F.expr("sum(size * size)").over(pair_window),
                "place": F.row_number().over(
                    pair_window.orderBy(F.desc("size"), "carrier")
                ),
            }
        )
        .filter(pax_per_day("double(total)") >= min_pax_day)
        # Always keep the top three carriers, since they include the largest competitor of any merging pair.
        .filter(f"place <= 3 OR 20000 * size > {max_rise} * total")
        .groupBy(*METRO_PAIR_KEY, "days", "total", "squares")
        .agg(
            F.sort_array(F.collect_list(F.struct("place", "carrier", "size"))).alias(
                "carriers"
            )
        )
    )
    flagged = materialize(
        metro_pairs.withColumn("a", F.explode("carriers"))
        .filter(f"20000 * a.size * a.size > {max_rise} * total * total")
        .withColumn("b", F.explode("carriers"))
        .filter(
            f"a.place < b.place AND 20000 * a.size * b.size > {max_rise} * total * total"
        )
        .filter(
            f"10000 * squares + 20000 * a.size * b.size > {max_hhi} * total * total"
        )
        .withColumn(
            "rival",
            F.expr(
                "get(carriers, CASE WHEN a.place > 1 THEN 0 WHEN b.place > 2 THEN 1 ELSE 2 END)"
            ),
        )
        .withColumns(
            {"total": F.expr("double(total)"), "pax_day": pax_per_day("double(total)")}
        )
        .selectExpr(
            "least(a.carrier, b.carrier) AS carrier_a",
            "greatest(a.carrier, b.carrier) AS carrier_b",
            *METRO_PAIR_KEY,
            "pax_day",
            "(a.size + b.size) / total AS combined_share",
            "10000 * squares / total / total AS hhi_before",
            "(10000 * squares + 20000 * a.size * b.size) / total / total AS hhi_after",
            "rival.carrier AS strongest_rival",
            "rival.size / total AS rival_share",
        )
    )
    return join_lookup(
        flagged,
        flagged.groupBy(*MERGER_KEY).agg(F.sum("pax_day").alias("affected_pax_day")),
        MERGER_KEY,
    )
