"""Sales: order lines priced as of their order time, revenue, price changes and baskets.

An order line is priced with the menu version that was valid when it was
ordered, so a later menu snapshot never changes the revenue of earlier days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierline.functions import utc_wall_time
from tierline.operators.joins import broadcast_if_small, lookup_enrich
from tierline.operators.ordering import top_k_per_group
from tierline.operators.relational import spread_by_key
from tierline.plans.common import new_lakehouse, read_input, stored
from tierline.plans.menu import MENU_HISTORY_REPLAY_SQL, SILVER_MENU, history, latest_updates, with_menu_version
from tierline.plans.orders import ORDER_COLUMNS
from tierline.sources.tables import Lakehouse, overwrite_table

SILVER_ORDER_LINES = "slv_order_lines"
GOLD_REVENUE = "gld_item_revenue"
GOLD_DASHBOARD = "gld_sales_dashboard"

DAY_MICROS = 86_400_000_000


def timed_lines(order_details: DataFrame, order_times: DataFrame) -> DataFrame:
    """Distinct order lines that name an item, with the earliest known time of their order."""
    rows = order_details.count()
    lines = spread_by_key(order_details.select(*ORDER_COLUMNS).filter(F.col("item_id").isNotNull()), "order_id", rows).distinct()
    times = spread_by_key(order_times.select("order_id", "ordered_at").filter(F.col("ordered_at").isNotNull()), "order_id", rows)
    times = times.groupBy("order_id").agg(F.min("ordered_at").alias("ordered_at"))
    return lines.join(times, "order_id", "left").select(*ORDER_COLUMNS, "ordered_at")


def lines_at_order_price(lines: DataFrame, menu_history: DataFrame) -> DataFrame:
    """Each timed line with the menu version valid at its order time, or NULLs when there is none."""
    return with_menu_version(lines, menu_history, "ordered_at").select(*ORDER_COLUMNS, "ordered_at", "item_name", "price", "valid_from")


def revenue_by_day(priced_lines: DataFrame) -> DataFrame:
    """Lines, orders, unpriced lines and revenue per UTC day and item; lines without a time form a NULL day.

    Lines are first summed up by order, so that orders are counted and not told apart again.
    """
    day = F.to_date(utc_wall_time("ordered_at")).alias("order_day")
    lines = spread_by_key(priced_lines.select("order_id", "item_id", day, "price"), "order_id", priced_lines.count())
    per_order = lines.groupBy("order_id", "order_day", "item_id").agg(
        F.count(F.lit(1)).alias("line_count"), F.count_if(F.col("price").isNull()).alias("unpriced_lines"), F.sum("price").alias("revenue")
    )
    return per_order.groupBy("order_day", "item_id").agg(
        F.sum("line_count").alias("line_count"), F.count("order_id").alias("order_count"), *[F.sum(c).alias(c) for c in ("unpriced_lines", "revenue")]
    )


def price_change_effect(lines: DataFrame, menu_history: DataFrame, days: int = 7) -> DataFrame:
    """Per price change: the item's order lines in the ``days`` before it and from it on.

    Days have 24 hours. Changes close to each other may count the same line.
    """
    by_time = Window.partitionBy("menu_item_id").orderBy("valid_from")
    changes = (
        menu_history.withColumn("old_price", F.lag("price").over(by_time))
        .withColumn("_version", F.row_number().over(by_time))
        .filter(F.col("_version") > 1)
        .select("menu_item_id", F.col("valid_from").alias("changed_at"), "old_price", F.col("price").alias("new_price"))
    )
    changes, _ = broadcast_if_small(changes)
    since = F.unix_micros("ordered_at") - F.unix_micros("changed_at")
    near = (since >= -days * DAY_MICROS) & (since < days * DAY_MICROS)
    key = ["menu_item_id", "changed_at"]
    counts = (
        lines.join(changes.select(*key), (F.col("item_id") == F.col("menu_item_id")) & near)
        .groupBy(*key)
        .agg(F.count_if(since < 0).alias("lines_before"), F.count_if(since >= 0).alias("lines_after"))
    )
    return changes.join(counts, key, "left").select(
        *key, "old_price", "new_price", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("lines_before", "lines_after")]
    )


def items_ordered_together(order_details: DataFrame) -> DataFrame:
    """Every pair of items found in one order, with support, confidence both ways and lift.

    A basket is the set of items of an order. Pairs are unfolded one item at a
    time and counted on the map side, so no task holds all pairs of a basket.
    """
    lines = order_details.filter(F.col("item_id").isNotNull())
    baskets = stored(lines.groupBy("order_id").agg(F.array_sort(F.collect_set("item_id")).alias("items")), "baskets")
    total = baskets.agg(F.count(F.lit(1))).scalar()
    per_item, _ = broadcast_if_small(baskets.select(F.explode("items").alias("item")).groupBy("item").agg(F.count(F.lit(1)).alias("n")))

    firsts = baskets.select("items", F.posexplode("items").alias("at", "item_a"))
    later = F.slice("items", F.col("at") + 2, F.size("items"))
    pairs = firsts.select("item_a", F.explode(later).alias("item_b")).groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("order_count"))
    for side in ("a", "b"):
        pairs = pairs.join(per_item.select(F.col("item").alias(f"item_{side}"), F.col("n").alias(f"n_{side}")), f"item_{side}")
    confidence_ab = F.col("order_count") / F.col("n_a")
    return pairs.select(
        "item_a",
        "item_b",
        "order_count",
        (F.col("order_count") / total).alias("support"),
        confidence_ab.alias("confidence_ab"),
        (F.col("order_count") / F.col("n_b")).alias("confidence_ba"),
        (confidence_ab / (F.col("n_b") / total)).alias("lift"),
    )


ALL_CATEGORIES = "All"


def sales_dashboard(priced_lines: DataFrame, categories: DataFrame, top: int = 10) -> DataFrame:
    """Headline figures, top items, and sales by UTC day and hour, for all lines and for each menu category.

    ``categories`` has ``menu_item_id`` and ``category``. An order has one time, so
    lines are first summed up by order: the orders of a day are then counted,
    not told apart again. Without any line, the headline figures of all lines remain.
    """
    lines = lookup_enrich(priced_lines.select("order_id", "item_id", "ordered_at", "price"), categories, "item_id", "menu_item_id", ["category"])
    lines = spread_by_key(lines, "order_id", priced_lines.count())
    # A category may itself be named like the filter that keeps every line.
    filters = F.explode(F.array_compact(F.array_distinct(F.array(F.lit(ALL_CATEGORIES), "category")))).alias("category_filter")
    sums = [F.sum("line_count").alias("line_count"), F.sum("revenue").alias("revenue")]
    baskets = lines.groupBy("order_id", "ordered_at", "item_id", "category").agg(F.count(F.lit(1)).alias("line_count"), F.sum("price").alias("revenue"))
    orders = F.count("order_id").alias("order_count")

    items = baskets.groupBy("item_id", "category").agg(orders, *sums).select("*", filters)
    best = top_k_per_group(items, "category_filter", [F.desc("line_count"), F.asc("item_id")], top)
    columns = ["dataset", "category_filter", "position", "label", "order_count", "line_count", "revenue"]
    best = best.withColumns({"dataset": F.lit("top_10_items"), "label": F.col("item_id").cast("string")}).select(columns)

    at = utc_wall_time("ordered_at")
    cell = lambda dataset, label: F.struct(F.lit(dataset).alias("dataset"), label.cast("string").alias("label"))
    timed = [F.when(at.isNotNull(), cell(name, F.date_format(at, form))) for name, form in (("by_day", "yyyy-MM-dd"), ("by_hour", "HH"))]
    cells = F.explode(F.array_compact(F.array(cell("kpis", F.lit(None)), *timed))).alias("cell")
    per_order = baskets.select("*", filters).groupBy("order_id", "ordered_at", "category_filter").agg(*sums)
    totals = per_order.select("category_filter", "order_id", "line_count", "revenue", cells).select("cell.*", "category_filter", "order_id", "line_count", "revenue")
    no_lines = "dataset string, label string, category_filter string, order_id long, line_count long, revenue double"
    totals = totals.unionByName(priced_lines.sparkSession.createDataFrame([("kpis", None, ALL_CATEGORIES, None, 0, None)], no_lines))
    totals = totals.groupBy("dataset", "category_filter", "label").agg(orders, *sums)
    # one row per day or hour of a category
    by_label = Window.partitionBy("dataset", "category_filter").orderBy("label")
    return totals.withColumn("position", F.row_number().over(by_label)).select(columns).unionByName(best)


def price_index(snapshots: DataFrame, menu_history: DataFrame, lines: DataFrame) -> DataFrame:
    """Chained index of menu prices over the snapshot times, weighted by the order lines of each item.

    Each step compares the items that have a usable price (finite and above 0)
    now and at the snapshot before. The first snapshot has index 100.
    """
    times = snapshots.agg(F.array_sort(F.collect_set("snapshot_at"))).scalar()
    valid = lambda t: (F.col("valid_from") <= t) & (F.col("valid_to").isNull() | (t < F.col("valid_to")))
    priced = menu_history.withColumn("times", times).select("menu_item_id", "price", F.explode(F.filter("times", valid)).alias("snapshot_at"))
    # Versions follow each other without a gap, so the row before is that of the snapshot before.
    before = F.lag("price").over(Window.partitionBy("menu_item_id").orderBy("snapshot_at"))
    usable = lambda price: (F.col(price) > 0) & (F.col(price) < float("inf"))
    compared = priced.withColumn("price_before", before).where(usable("price") & usable("price_before"))
    weights = lines.groupBy("item_id").agg(F.count(F.lit(1)).alias("weight"))
    steps = (
        compared.join(weights, F.col("menu_item_id") == F.col("item_id"))
        .groupBy("snapshot_at")
        .agg(F.count(F.lit(1)).alias("item_count"), (F.sum(F.col("weight") * F.col("price")) / F.sum(F.col("weight") * F.col("price_before"))).alias("change"))
    )
    steps = snapshots.select("snapshot_at").distinct().join(steps, "snapshot_at", "left").fillna({"item_count": 0, "change": 1.0})
    # one row per snapshot time: a bounded, unpartitioned running product
    so_far = F.collect_list("change").over(Window.orderBy("snapshot_at").rowsBetween(Window.unboundedPreceding, 0))
    return steps.withColumn("price_index", F.aggregate(so_far, F.lit(100.0), lambda index, change: index * change))


def refresh_revenue(order_details: DataFrame, order_times: DataFrame, snapshots: DataFrame, lake: Lakehouse) -> DataFrame:
    """Store the menu history, the priced order lines and the revenue table; a rerun gives the same tables."""
    menu_history = overwrite_table(history(snapshots), lake, SILVER_MENU)
    lines = overwrite_table(lines_at_order_price(timed_lines(order_details, order_times), menu_history), lake, SILVER_ORDER_LINES)
    return overwrite_table(revenue_by_day(lines), lake, GOLD_REVENUE)


# ---------------------------------------------------------------- queries over a data folder


def _timed_lines_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return timed_lines(read_input(spark, data_dir, "order_details"), read_input(spark, data_dir, "order_times"))


def order_lines_at_order_price(spark: SparkSession, data_dir: str) -> DataFrame:
    return lines_at_order_price(_timed_lines_of(spark, data_dir), history(read_input(spark, data_dir, "menu_snapshots")))


def order_revenue_job(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = [read_input(spark, data_dir, t) for t in ("order_details", "order_times", "menu_snapshots")]
    return refresh_revenue(*tables, new_lakehouse(spark, "sales"))


def sales_dashboard_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price all order lines once, then fill and store the dashboard from the stored lines."""
    details, times, snapshots = (read_input(spark, data_dir, t) for t in ("order_details", "order_times", "menu_snapshots"))
    lake = new_lakehouse(spark, "sales")
    refresh_revenue(details, times, snapshots, lake)
    return overwrite_table(sales_dashboard(lake.table(SILVER_ORDER_LINES), latest_updates(snapshots, ["category"])), lake, GOLD_DASHBOARD)


def menu_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    snapshots = read_input(spark, data_dir, "menu_snapshots")
    return price_index(snapshots, history(snapshots), _timed_lines_of(spark, data_dir))


def menu_price_change_effect(spark: SparkSession, data_dir: str, days: int = 7) -> DataFrame:
    return price_change_effect(_timed_lines_of(spark, data_dir), history(read_input(spark, data_dir, "menu_snapshots")), days)


def menu_items_ordered_together(spark: SparkSession, data_dir: str) -> DataFrame:
    return items_ordered_together(read_input(spark, data_dir, "order_details"))


# ---------------------------------------------------------------- expected results as DuckDB SQL, used by tests

ORDER_LINES_AT_ORDER_PRICE_SQL = f"""
WITH h AS ({MENU_HISTORY_REPLAY_SQL}),
t AS (SELECT order_id, min(ordered_at) AS ordered_at FROM order_times GROUP BY order_id),
l AS (SELECT DISTINCT order_details_id, order_id, item_id FROM order_details WHERE item_id IS NOT NULL)
SELECT l.*, t.ordered_at, h.item_name, h.price, h.valid_from
FROM l LEFT JOIN t ON l.order_id = t.order_id
LEFT JOIN h ON h.menu_item_id = l.item_id AND h.valid_from <= t.ordered_at AND (h.valid_to IS NULL OR t.ordered_at < h.valid_to)
"""

ORDER_REVENUE_SQL = f"""
SELECT CAST(ordered_at AT TIME ZONE 'UTC' AS DATE) AS order_day, item_id, count(*) AS line_count,
       count(DISTINCT order_id) AS order_count, count_if(price IS NULL) AS unpriced_lines, sum(price) AS revenue
FROM ({ORDER_LINES_AT_ORDER_PRICE_SQL}) p GROUP BY ALL
"""

MENU_PRICE_CHANGE_EFFECT_SQL = f"""
WITH p AS ({ORDER_LINES_AT_ORDER_PRICE_SQL}),
v AS (SELECT menu_item_id, valid_from AS changed_at, lag(price) OVER w AS old_price, price AS new_price, row_number() OVER w AS version
      FROM ({MENU_HISTORY_REPLAY_SQL}) h WINDOW w AS (PARTITION BY menu_item_id ORDER BY valid_from))
SELECT v.menu_item_id, changed_at, old_price, new_price,
       count_if(ordered_at >= changed_at - INTERVAL 168 HOUR AND ordered_at < changed_at) AS lines_before,
       count_if(ordered_at >= changed_at AND ordered_at < changed_at + INTERVAL 168 HOUR) AS lines_after
FROM v LEFT JOIN p ON p.item_id = v.menu_item_id WHERE version > 1 GROUP BY ALL
"""

MENU_ITEMS_ORDERED_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT order_id, item_id FROM order_details WHERE item_id IS NOT NULL),
n AS (SELECT count(DISTINCT order_id) AS total FROM b),
i AS (SELECT item_id, count(*) AS n FROM b GROUP BY item_id),
p AS (SELECT x.item_id AS item_a, y.item_id AS item_b, count(*) AS order_count
      FROM b x JOIN b y ON x.order_id = y.order_id AND x.item_id < y.item_id GROUP BY ALL)
SELECT item_a, item_b, order_count, order_count / total AS support, order_count / a.n AS confidence_ab,
       order_count / c.n AS confidence_ba, (order_count / a.n) / (c.n / total) AS lift
FROM p JOIN i a ON a.item_id = item_a JOIN i c ON c.item_id = item_b CROSS JOIN n
"""

SALES_DASHBOARD_SQL = f"""
WITH c AS (SELECT menu_item_id, category FROM menu_snapshots WHERE menu_item_id IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY menu_item_id ORDER BY snapshot_at DESC, source_file DESC, line_no DESC) = 1),
l AS (SELECT p.*, c.category, ordered_at AT TIME ZONE 'UTC' AS wall FROM ({ORDER_LINES_AT_ORDER_PRICE_SQL}) p LEFT JOIN c ON item_id = c.menu_item_id),
f AS (SELECT 'All' AS category_filter, * FROM l UNION ALL SELECT category, * FROM l WHERE category <> 'All'),
d AS (
  SELECT 'kpis' AS dataset, NULL AS label, * FROM f
  UNION ALL SELECT 'by_day', strftime(wall, '%Y-%m-%d'), * FROM f WHERE wall IS NOT NULL
  UNION ALL SELECT 'by_hour', strftime(wall, '%H'), * FROM f WHERE wall IS NOT NULL),
i AS (SELECT category_filter, item_id, count(DISTINCT order_id) AS order_count, count(*) AS line_count, sum(price) AS revenue FROM f GROUP BY ALL)
SELECT dataset, category_filter, row_number() OVER (PARTITION BY dataset, category_filter ORDER BY label) AS position, label,
       count(DISTINCT order_id) AS order_count, count(*) AS line_count, sum(price) AS revenue
FROM d GROUP BY dataset, category_filter, label
UNION ALL
SELECT 'top_10_items', category_filter, row_number() OVER w, CAST(item_id AS VARCHAR), order_count, line_count, revenue
FROM i WINDOW w AS (PARTITION BY category_filter ORDER BY line_count DESC, item_id) QUALIFY row_number() OVER w <= 10
"""

MENU_PRICE_INDEX_SQL = f"""
WITH RECURSIVE t AS (SELECT snapshot_at, row_number() OVER (ORDER BY snapshot_at) AS n FROM (SELECT DISTINCT snapshot_at FROM menu_snapshots)),
p AS (SELECT t.n, h.menu_item_id, h.price FROM t JOIN ({MENU_HISTORY_REPLAY_SQL}) h ON h.valid_from <= t.snapshot_at AND (h.valid_to IS NULL OR t.snapshot_at < h.valid_to)
      WHERE h.price > 0 AND isfinite(h.price)),
w AS (SELECT item_id, count(*) AS weight FROM (SELECT DISTINCT order_details_id, order_id, item_id FROM order_details WHERE item_id IS NOT NULL) GROUP BY item_id),
s AS (SELECT now.n, count(*) AS item_count, sum(weight * now.price) / sum(weight * old.price) AS change
      FROM p now JOIN p old ON now.menu_item_id = old.menu_item_id AND now.n = old.n + 1 JOIN w ON w.item_id = now.menu_item_id GROUP BY now.n),
x AS (SELECT t.n, snapshot_at, coalesce(item_count, 0) AS item_count, coalesce(change, 1.0) AS change FROM t LEFT JOIN s ON s.n = t.n),
r AS (SELECT *, CAST(100 AS DOUBLE) AS price_index FROM x WHERE n = 1
      UNION ALL SELECT x.*, r.price_index * x.change FROM r JOIN x ON x.n = r.n + 1)
SELECT snapshot_at, item_count, change, price_index FROM r
"""
