"""Build the fixed consumer price index basket and maintain its master tables.

Master tables and price files may contain duplicate ids. Deduplication keeps the row with the
highest ``row_seq``, even if its values are null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit

from pricetide.functions.dates import price_file_name
from pricetide.functions.numeric import finite
from pricetide.operators.relational import keep_last
from pricetide.operators.skew import join_lookup
from pricetide.runtime.scratch import materialize
from pricetide.settings import BASKET_RULES, BasketRules

_IS_USABLE_REVISION = "product_id IS NOT NULL AND change_kind IN ('upsert', 'delete')"


def leaf_categories(
    categories: DataFrame, rules: BasketRules = BASKET_RULES
) -> DataFrame:
    """Return ``category_id`` and ``category_weight`` for each leaf category."""
    leaves = categories.filter(
        f"hierarchy = {rules.leaf_level} AND category_id IS NOT NULL"
    )
    weight = coalesce(finite("weight"), lit(rules.default_category_weight))
    latest = keep_last(leaves, ["category_id"], "row_seq")
    return latest.select("category_id", weight.alias("category_weight"))


def leaf_products(
    categories: DataFrame, products: DataFrame, rules: BasketRules = BASKET_RULES
) -> DataFrame:
    """Return each product's latest leaf-category master row, with product and category weights."""
    leaves = leaf_categories(categories, rules)
    products_in_leaves = join_lookup(
        products.filter("product_id IS NOT NULL"), leaves, ["category_id"]
    )
    weight = coalesce(finite("weight"), lit(rules.default_product_weight))
    return keep_last(products_in_leaves, ["product_id"], "row_seq").select(
        "product_id", "category_id", weight.alias("product_weight"), "category_weight"
    )


def base_day_prices(prices: DataFrame, rules: BasketRules = BASKET_RULES) -> DataFrame:
    """Return ``product_id`` and a nullable ``base_price`` from the base date's price file."""
    base_prices = prices.filter(
        f"file_name = '{price_file_name(rules.base_date)}' AND product_id IS NOT NULL"
    )
    latest = keep_last(base_prices, ["product_id"], "row_seq")
    return latest.select("product_id", finite("price").alias("base_price"))


def build_basket(
    categories: DataFrame,
    products: DataFrame,
    prices: DataFrame,
    rules: BasketRules = BASKET_RULES,
) -> DataFrame:
    """Materialize the leaf products listed on the base date, with base prices and weights."""
    basket = leaf_products(categories, products, rules).join(
        base_day_prices(prices, rules), "product_id"
    )
    columns = [
        "product_id",
        "category_id",
        "base_price",
        "product_weight",
        "category_weight",
    ]
    return materialize(basket.select(columns))


def deduplicate_master(products: DataFrame) -> DataFrame:
    """Return the latest master row per product, in any category, with no revisions applied."""
    latest = keep_last(
        products.filter("product_id IS NOT NULL"), ["product_id"], "row_seq"
    )
    return latest.selectExpr(
        "product_id",
        "category_id",
        "weight",
        "bigint(NULL) AS revision_seq",
        "'kept' AS outcome",
    )


def unusable_revisions(revisions: DataFrame) -> DataFrame:
    """Return revisions with a null ``product_id`` or a null or unknown ``change_kind``."""
    return revisions.filter(f"({_IS_USABLE_REVISION}) IS NOT TRUE")


def revised_products(master: DataFrame, revisions: DataFrame) -> DataFrame:
    """Return a new master row for each product whose latest usable revision hasn't been applied.

    ``outcome`` is 'updated' or 'deleted' for products in the original master, and 'inserted' or
    'withdrawn' otherwise. Removed products keep a tombstone row so that an older, late-arriving
    upsert can't restore them.
    """
    latest = keep_last(
        revisions.filter(_IS_USABLE_REVISION), ["product_id"], "revision_seq"
    )
    applied = master.selectExpr(
        "product_id",
        "revision_seq AS applied_seq",
        "outcome IN ('kept', 'updated', 'deleted') AS is_original",
    )
    return (
        latest.join(applied, "product_id", "left")
        .filter("applied_seq IS NULL OR revision_seq > applied_seq")
        .selectExpr(
            "product_id",
            "category_id",
            "weight",
            "revision_seq",
            """CASE change_kind WHEN 'upsert' THEN if(is_original, 'updated', 'inserted')
                                ELSE if(is_original, 'deleted', 'withdrawn') END AS outcome""",
        )
    )


def active_products(master: DataFrame) -> DataFrame:
    return master.filter("outcome NOT IN ('deleted', 'withdrawn')")


def apply_master_revisions(products: DataFrame, revisions: DataFrame) -> DataFrame:
    """Merge a revision feed into the product master, in the schema ``build_basket`` expects."""
    master = deduplicate_master(products)
    versions = master.unionByName(revised_products(master, revisions))
    latest = keep_last(versions, ["product_id"], "revision_seq")
    return active_products(latest).withColumn("row_seq", lit(0))


def audit_masters(
    categories: DataFrame,
    products: DataFrame,
    prices: DataFrame,
    rules: BasketRules = BASKET_RULES,
) -> DataFrame:
    """Report each issue that would cause a master row to be dropped, overridden or defaulted."""
    category_lookup = materialize(
        categories.groupBy("category_id").agg(
            expr(f"bool_or(hierarchy <=> {rules.leaf_level}) AS is_leaf")
        )
    )
    parents = category_lookup.selectExpr(
        "category_id AS parent_id", "true AS parent_exists"
    )
    category_issues = _master_issues(
        "basket_categories",
        join_lookup(
            _normalize_master(categories, "category_id"), parents, ["parent_id"], "left"
        ),
        unknown_parent="parent_id IS NOT NULL AND parent_exists IS NULL",
    )
    enriched_products = join_lookup(
        _normalize_master(products, "product_id"),
        category_lookup,
        ["category_id"],
        "left",
    )
    product_issues = _master_issues(
        "basket_products",
        join_lookup(
            enriched_products,
            materialize(base_day_prices(prices, rules)),
            ["product_id"],
            "left",
        ),
        not_in_leaf="is_leaf IS NOT TRUE",
        no_base_price="(base_price > 0) IS NOT TRUE",
    )
    return category_issues.unionByName(product_issues)


def category_ancestors(categories: DataFrame) -> DataFrame:
    """Return the hierarchy's transitive closure as ``category_id``, ``ancestor_id`` pairs.

    Handles any depth and cycles. Path doubling keeps the number of iterations at O(log depth).
    """
    nodes = keep_last(
        categories.filter("category_id IS NOT NULL"), ["category_id"], "row_seq"
    )
    parents = nodes.selectExpr(
        "category_id", "parent_id AS ancestor_id", "1L AS steps"
    ).join(nodes.selectExpr("category_id AS ancestor_id"), "ancestor_id", "left_semi")
    paths, max_steps = materialize(parents), 1
    while not (frontier := paths.filter(f"steps = {max_steps}")).isEmpty():
        extensions = paths.selectExpr(
            "category_id AS via", "ancestor_id", f"steps + {max_steps} AS steps"
        )
        new_paths = frontier.selectExpr("category_id", "ancestor_id AS via").join(
            extensions, "via"
        )
        paths = materialize(
            paths.unionByName(new_paths.drop("via"))
            .groupBy("category_id", "ancestor_id")
            .agg(expr("min(steps) AS steps"))
        )
        max_steps *= 2
    return paths.filter("category_id != ancestor_id").drop("steps")


def _normalize_master(master: DataFrame, id_column: str) -> DataFrame:
    """Add ``entity_id`` and each id's ``last_seq``, and replace non-finite weights with null."""
    last_seq_by_id = materialize(
        master.groupBy(id_column).agg(expr("max(row_seq) AS last_seq"))
    )
    return join_lookup(master, last_seq_by_id, [id_column], "left").withColumns(
        {"entity_id": col(id_column), "weight": finite("weight")}
    )


def _master_issues(
    table_name: str, entities: DataFrame, **extra_checks: str
) -> DataFrame:
    checks = {
        "repeated_id": "row_seq < last_seq",
        "missing_weight": "weight IS NULL",
        "nonpositive_weight": "weight <= 0",
        **extra_checks,
    }
    issues_sql = ", ".join(
        f"if({condition}, '{issue}', NULL)" for issue, condition in checks.items()
    )
    return entities.selectExpr(
        f"'{table_name}' AS table_name",
        "row_seq",
        f"explode(if(entity_id IS NULL, array('null_id'), array({issues_sql}))) AS issue",
        "entity_id",
    ).filter("issue IS NOT NULL")
