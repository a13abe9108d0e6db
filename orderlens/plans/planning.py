"""Tables for planning: dashboard totals, what drives costs, shared baskets and unbilled freight.

Each of them shuffles order-level rows once, on the order or product they belong to. What follows
works on counts that are combined before they are shuffled again, and that no longer grow with
the number of orders.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.numeric import money_sum, safe_divide
from orderlens.functions.text import strip_ws
from orderlens.operators.joins import broadcast_if_small
from orderlens.session import materialize

CUBE_KEYS = ["order_year", "market", "category_name", "shipping_mode"]
_EXACT = "decimal(30,10)"


def _cells(combination: Column, keys: list[str]) -> Column:
    """The cell of every subset of ``keys`` that a combination of key values counts in.

    Keys outside the subset are null; a subset with a key that has no value is left out.
    """
    cells = []
    for subset in range(1 << len(keys)):
        inside = [k for i, k in enumerate(keys) if subset >> i & 1]
        cell = F.struct(
            F.lit(subset).alias("subset"),
            *[(combination[k] if k in inside else F.nullif(combination[k], combination[k])).alias(k) for k in keys],
        )
        known = F.lit(True)
        for k in inside:
            known &= combination[k].isNotNull()
        cells.append(F.when(known, cell))
    return F.array_compact(F.array(*cells))


def _distinct_per_cell(cleaned: DataFrame, column: str, name: str, keys: list[str]) -> DataFrame:
    """How many different values of ``column`` each cell holds.

    The lines are shuffled once, on the value, where its cells are listed without repeats; the
    number of key combinations bounds that list.
    """
    held = cleaned.where(F.col(column).isNotNull()).groupBy(column).agg(F.collect_set(F.struct(*keys)).alias("held"))
    cells = F.array_distinct(F.flatten(F.transform("held", lambda combination: _cells(combination, keys))))
    return held.select(F.explode(cells).alias("cell")).groupBy("cell").agg(F.count("*").alias(name))


def dashboard_cube(cleaned: DataFrame, keys: list[str] = CUBE_KEYS) -> DataFrame:
    """Totals for every combination of the keys' values, subtotals included.

    A null key means all values. Lines without a value for a key are left out where that key counts.
    """
    money = {"item_total": "item_total_sum", "sales": "sales_sum", "profit": "profit_sum"}
    leaves = cleaned.groupBy(*keys).agg(
        F.count("*").alias("n_lines"),
        *[F.sum(F.col(c).cast(_EXACT)).alias(name) for c, name in money.items()],
        F.sum("late_delivery_risk").alias("late"),
        F.count("late_delivery_risk").alias("known"),
    )
    measures = ["n_lines", *money.values(), "late", "known"]
    totals = leaves.select(F.explode(_cells(F.struct(*keys), keys)).alias("cell"), *measures)
    parts = totals.unionByName(
        _distinct_per_cell(cleaned, "order_id", "n_orders", keys), allowMissingColumns=True
    ).unionByName(_distinct_per_cell(cleaned, "order_customer_id", "n_customers", keys), allowMissingColumns=True)
    summed = parts.groupBy("cell").agg(*[F.sum(c).alias(c) for c in [*measures, "n_orders", "n_customers"]])
    return summed.select(
        *[F.col("cell")[k].alias(k) for k in keys],
        "n_lines",
        F.coalesce("n_orders", F.lit(0)).alias("n_orders"),
        F.coalesce("n_customers", F.lit(0)).alias("n_customers"),
        *[F.coalesce(F.col(name).cast("double"), F.lit(0.0)).alias(name) for name in money.values()],
        safe_divide(F.col("late").cast("double"), F.col("known").cast("double")).alias("late_rate"),
    )


def yearly_cost_drivers(cleaned: DataFrame) -> DataFrame:
    """Each category's change in item cost against the year before, split by its causes.

    For products sold in both years, the change comes from units sold (at last year's unit cost)
    and from unit cost (at this year's units); the rest comes from products that are new or
    were dropped. The four effects add up to the change.
    """
    sold = cleaned.where("quantity > 0 and order_year is not null and category_name is not null")
    products = sold.groupBy("product_id", "category_name", "order_year").agg(
        money_sum("item_total").alias("cost"), F.sum("quantity").cast("double").alias("units")
    )
    # A product's year counts twice: as itself, and as the year before the next one.
    year = F.col("order_year")
    seen = F.explode(F.array(*[
        F.struct((year + ahead).alias("order_year"), F.lit(ahead == 0).alias("now")) for ahead in (0, 1)
    ]))
    now = F.col("seen.now")
    years = (
        products.select("product_id", "category_name", "cost", "units", seen.alias("seen"))
        .groupBy("product_id", "category_name", F.col("seen.order_year").alias("order_year"))
        .agg(*[
            F.max(F.when(now if current else ~now, F.col(value))).alias(prefix + value)
            for prefix, current in (("", True), ("prev_", False))
            for value in ("cost", "units")
        ])
    )
    stays, is_new = F.col("cost").isNotNull() & F.col("prev_cost").isNotNull(), F.col("prev_cost").isNull()
    before, after = F.col("prev_cost") / F.col("prev_units"), F.col("cost") / F.col("units")
    effects = {
        "volume_effect": F.when(stays, (F.col("units") - F.col("prev_units")) * before),
        "unit_cost_effect": F.when(stays, (after - before) * F.col("units")),
        "new_effect": F.when(is_new, F.col("cost")),
        "dropped_effect": F.when(F.col("cost").isNull(), -F.col("prev_cost")),
    }
    categories = years.groupBy("category_name", "order_year").agg(
        money_sum("cost").alias("cost"),
        money_sum("prev_cost").alias("prev_cost"),
        *[money_sum(effect).alias(name) for name, effect in effects.items()],
        F.count("cost").alias("n_now"),
        F.count("prev_cost").alias("n_before"),
    )
    # Only years that have lines themselves and follow one that has.
    all_categories = Window.partitionBy("order_year")
    compared = (F.max("n_now").over(all_categories) > 0) & (F.max("n_before").over(all_categories) > 0)
    return categories.withColumn("compared", compared).where("compared").select(
        "category_name", "order_year", "cost", "prev_cost", *effects
    )


def products_ordered_together(cleaned: DataFrame) -> DataFrame:
    """Pairs of products that share orders, and how much more often than by chance.

    An order lists its different products once; their pairs are counted inside each task before
    they are shuffled. A product paired with itself gives the orders that hold it.
    """
    held = F.sort_array(F.collect_set("product_id")).alias("held")
    baskets = materialize(cleaned.groupBy("order_id").agg(held), "baskets")

    def with_later(product: Column, place: Column) -> Column:
        later = F.slice("held", place + 1, F.size("held"))
        return F.transform(later, lambda other: F.struct(product.alias("product_a"), other.alias("product_b")))

    pairs = baskets.select(F.explode(F.flatten(F.transform("held", with_later))).alias("pair"))
    pairs = materialize(pairs.groupBy("pair.product_a", "pair.product_b").agg(F.count("*").alias("n_orders")), "pairs")
    alone = broadcast_if_small(pairs.where("product_a = product_b"))
    sides = [alone.select(side, F.col("n_orders").alias(f"n_orders_{side[-1]}")) for side in ("product_a", "product_b")]
    together = pairs.where("product_a < product_b").join(sides[0], "product_a").join(sides[1], "product_b")
    by_chance = F.col("n_orders_a").cast("double") * F.col("n_orders_b")
    return together.select(
        "product_a",
        "product_b",
        "n_orders",
        "n_orders_a",
        "n_orders_b",
        (F.col("n_orders").cast("double") * F.lit(baskets.count()) / by_chance).alias("lift"),
    )


def unbilled_freight(orders: DataFrame, charges: DataFrame, current: DataFrame) -> DataFrame:
    """Per month: orders placed so far whose freight was not billed by its end, and what it cost.

    ``orders`` has one row per order with ``first_order_date``; ``charges`` are all bills and ``current``
    their latest copies. An order waits from the month it is placed to the month of its first
    freight bill, so running sums over months of those who come and go give the state at each end.
    """
    is_freight = F.lower(strip_ws(F.col("charge_type"))) == "freight"

    def month_of(date: str) -> Column:
        return F.year(date) * 12 + F.month(date) - 1

    billed = charges.where(is_freight).groupBy("order_id").agg(F.min("billed_at").alias("first_billed_at"))
    amounts = current.where(is_freight).groupBy("order_id").agg(F.sum(F.col("amount").cast(_EXACT)).alias("amount"))
    placed = orders.where("first_order_date is not null").select("order_id", month_of("first_order_date").alias("placed"))
    waits = placed.join(billed, "order_id", "left").join(amounts, "order_id", "left").select(
        "placed",
        F.when(F.col("first_billed_at").isNotNull(), F.greatest("placed", month_of("first_billed_at"))).alias("billed"),
        F.coalesce("amount", F.lit(0).cast(_EXACT)).alias("amount"),
    )
    is_billed = F.col("billed").isNotNull()
    comes = F.struct(
        F.col("placed").alias("m"),
        F.lit(1).alias("orders"),
        is_billed.cast("int").alias("later"),
        (~is_billed).cast("int").alias("never"),
        F.when(is_billed, F.col("amount")).alias("amount"),
    )
    goes = F.struct(
        F.col("billed").alias("m"),
        F.lit(0).alias("orders"),
        F.lit(-1).alias("later"),
        F.lit(0).alias("never"),
        (-F.col("amount")).cast(_EXACT).alias("amount"),
    )
    changes = waits.select(F.explode(F.array_compact(F.array(comes, F.when(is_billed, goes)))).alias("change"))
    figures = ["orders", "later", "never", "amount"]
    months = changes.groupBy("change.m").agg(*[F.sum(f"change.{c}").alias(c) for c in figures])
    so_far = Window.orderBy("m")  # one row per month
    return months.select("m", F.col("orders").alias("new"), *[F.sum(c).over(so_far).alias(c) for c in figures]).where(
        "new > 0"
    ).select(
        F.floor(F.col("m") / 12).cast("int").alias("year"),
        (F.col("m") % 12 + 1).cast("int").alias("month"),
        F.col("orders").alias("n_orders"),
        F.col("later").alias("n_billed_later"),
        F.col("never").alias("n_never_billed"),
        F.coalesce(F.col("amount").cast("double"), F.lit(0.0)).alias("later_billed_sum"),
    )
