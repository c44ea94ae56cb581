"""What the survey's suppressed and incomplete cells cost in people.

A block is what the survey reports for one area, year and sector: a total over all
occupations, group totals, and single occupations.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laborcost.functions import ratio
from laborcost.operators.wages import OBSERVATION_COLUMNS, WAGE_OBSERVATIONS_SQL

ALL_OCCUPATIONS = "00-0000"


def is_group(occ_code: Column) -> Column:
    """True for codes that stand for a group of occupations, or for all."""
    return F.endswith(occ_code, F.lit("-0000"))


def unusable_headcount(observations: DataFrame) -> DataFrame:
    """Per year and sector how many people the survey reports and how many of them the
    wage panel can count: ``year, naics, n_blocks, n_unknown, reported_emp, usable_emp, lost_share``.

    A block whose total is missing or suppressed is unknown: it is counted, but neither
    its reported nor its usable people are. Missing sectors are one sector.
    """
    total = F.col("occ_code") == ALL_OCCUPATIONS
    usable = reduce(and_, [F.col(c).isNotNull() for c in OBSERVATION_COLUMNS]) & ~is_group(F.col("occ_code"))
    blocks = (observations.groupBy("area", "year", "naics")
              .agg(F.sum(F.when(total, F.col("tot_emp"))).alias("reported"),
                   (F.count(F.when(total, F.col("tot_emp"))) == F.greatest(F.count(F.when(total, 1)), F.lit(1))).alias("known"),
                   F.sum(F.when(usable, F.col("tot_emp"))).alias("usable")))
    people = lambda column: F.coalesce(F.sum(F.when(F.col("known"), F.col(column))), F.lit(0)).cast("long")
    return (blocks.groupBy("year", "naics")
            .agg(F.count("*").alias("n_blocks"), F.count(F.when(~F.col("known"), 1)).alias("n_unknown"),
                 people("reported").alias("reported_emp"), people("usable").alias("usable_emp"))
            .withColumn("lost_share", ratio(F.col("reported_emp") - F.col("usable_emp"), F.col("reported_emp"))))


UNUSABLE_HEADCOUNT_SQL = f"""
WITH obs AS ({WAGE_OBSERVATIONS_SQL}),
blocks AS (
  SELECT area, year, naics,
         CASE WHEN count(*) FILTER (occ_code = '00-0000') > 0 AND bool_and(tot_emp IS NOT NULL) FILTER (occ_code = '00-0000')
              THEN sum(tot_emp) FILTER (occ_code = '00-0000') END AS reported,
         coalesce(sum(tot_emp) FILTER (occ_code NOT LIKE '%-0000' AND NOT (area IS NULL OR year IS NULL OR occ_title IS NULL
           OR naics IS NULL OR tot_emp IS NULL OR a_mean IS NULL)), 0) AS usable
  FROM obs GROUP BY ALL
)
SELECT year, naics, count(*) AS n_blocks, count(*) FILTER (reported IS NULL) AS n_unknown,
       CAST(coalesce(sum(reported), 0) AS BIGINT) AS reported_emp,
       CAST(coalesce(sum(usable) FILTER (reported IS NOT NULL), 0) AS BIGINT) AS usable_emp,
       (reported_emp - usable_emp) / nullif(reported_emp, 0) AS lost_share
FROM blocks GROUP BY year, naics
"""
