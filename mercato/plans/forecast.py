"""Monthly demand per SKU, learned from past ERP sales."""

from __future__ import annotations

import logging
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.operators.sales import dated_units
from mercato.schemas import QTY
from mercato.session import materialize
from mercato.sources.tables import read_table

log = logging.getLogger(__name__)

#: What the forecast chooses from: months averaged, and the factor on their mean.  Demand
#: is skewed, so a factor below 1 often comes closer to most months.
MONTHS, FACTORS = (3, 6, 12), (0.7, 0.8, 0.9, 1.0)

#: Past months that each choice is tried on.
TRIALS = 6


def expected(months: int, factor: float, ago: int = 0) -> Column:
    """Expected quantity ``ago`` months before the forecast month, from the months before it.

    ``past`` holds a SKU's quantities, the latest month first.
    """
    total = F.aggregate(F.slice("past", ago + 1, months), F.lit(0.0), lambda a, b: a + b)
    return F.greatest(total * (factor / months), F.lit(0.0))


def monthly_demand(units: DataFrame, month: str) -> DataFrame:
    """(sku, past, actual) from (sku, day, quantity), for SKUs sold in the year before ``month``.

    ``actual`` is the quantity of ``month`` itself, which no forecast uses.
    """
    ago = F.months_between(F.to_date(F.lit(month)), F.trunc("day", "month")).cast("int")
    totals = units.groupBy("sku", ago.alias("ago")).agg(F.sum("quantity").alias("quantity"))
    longest = TRIALS + max(MONTHS)
    by_month = F.map_from_entries(F.collect_list(F.struct("ago", F.coalesce("quantity", F.lit(0)).alias("quantity"))))
    sold = lambda k: F.coalesce(F.try_element_at("months", k), F.lit(0))
    return (totals.where(F.col("ago").between(0, longest)).groupBy("sku").agg(by_month.alias("months"))
            .where(F.exists(F.map_keys("months"), lambda k: k.between(1, 12)))
            .select("sku", F.transform(F.sequence(F.lit(1), F.lit(longest)), lambda k: sold(k).cast("double")).alias("past"),
                    sold(F.lit(0)).cast(QTY).alias("actual")))


def learn(demand: DataFrame) -> tuple[int, float]:
    """The months and factor with the least total error over the last ``TRIALS`` months."""
    choices = list(product(MONTHS, FACTORS))
    errors = demand.agg(*(
        F.sum(sum(F.abs(expected(*c, ago) - F.get("past", F.lit(ago - 1))) for ago in range(1, TRIALS + 1)))
        for c in choices)).first()
    return min(zip((round(e or 0.0, 3) for e in errors), choices))[1]


def demand_forecast(spark: SparkSession, root: str, month: str = "2024-12-01") -> DataFrame:
    """Forecast each SKU's demand in ``month`` from the months before, beside what was sold.

    Logs the total error, and that of forecasting each SKU's mean over the last year.
    """
    units = dated_units(
        read_table(spark, root, "erp_orders", ["salesInvoiceId", "docnumber", "issuedDate"]),
        read_table(spark, root, "erp_order_lines", ["sale_order", "items_product_sku", "items_quantity"]))
    demand = materialize(monthly_demand(units, month), "monthly_demand")
    choice = learn(demand)
    error = lambda forecast: F.sum(F.abs(forecast - F.col("actual").cast("double")))
    log.info("demand_forecast months=%d factor=%.1f error=%s mean_error=%s", *choice,
             *demand.agg(error(expected(*choice)), error(expected(12, 1.0))).first())
    return demand.select("sku", expected(*choice).alias("forecast"), "actual")
