"""Products that users order together, and which suggested products they open: the data behind
the shop's linked products."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.scan import previous_rows, prior_nonnull
from shoplens.operators.orders import cart_moves, cart_quantities, over_uses, valid_order
from shoplens.operators.payloads import PAYLOAD, elements, product_id_of, with_payload

ORDER = ["ts", "seq"]


def baskets(reqs: DataFrame) -> DataFrame:
    """``(products, baskets)``: every distinct set of products reserved at once, and how often.

    A Valid reservation takes the user's cart as it stands just before and leaves it empty. The moves
    between two reservations of a user therefore form one cart, named by the reservation before it;
    carts that no reservation ends are no baskets.
    """
    reserve = F.when(valid_order("Reserve"), F.col("seq"))
    moves = cart_moves(reqs).where(F.col("product_id").isNotNull())
    reserves = reqs.where(valid_order("Reserve")).select("user_id", *ORDER, reserve.alias("_reserve"))
    rows = moves.unionByName(reserves, allowMissingColumns=True)
    # -1 names the cart before a user's first reservation; offsets are never negative.
    named = prior_nonnull(rows, ["user_id"], ORDER, "_reserve", "_prior").withColumn("_cart", F.coalesce("_prior", F.lit(-1)))
    ended = named.where(F.col("_reserve").isNotNull()).select("user_id", "_cart")
    lines = cart_quantities(named.where(F.col("_reserve").isNull()), ["user_id", "_cart", "product_id"])
    held = lines.join(ended, ["user_id", "_cart"]).groupBy("user_id", "_cart").agg(F.sort_array(F.collect_set("product_id")).alias("products"))
    return held.groupBy("products").agg(F.count("*").alias("baskets"))


def products_ordered_together(reqs: DataFrame) -> DataFrame:
    """Pairs of products that share a basket, with the baskets of both and of each.

    Equal baskets are counted before their pairs are formed, and a basket's pairs are formed one
    product at a time, so neither a frequent basket nor a large one fills a task.
    """
    distinct = baskets(reqs)
    single = distinct.select(F.explode("products").alias("product"), "baskets").groupBy("product").agg(F.sum("baskets").alias("n"))
    placed = distinct.select("products", "baskets", F.posexplode("products").alias("_place", "product_a"))
    others = F.slice("products", F.col("_place") + 2, F.size("products"))
    pairs = placed.select("product_a", F.explode(others).alias("product_b"), "baskets").groupBy("product_a", "product_b").agg(
        F.sum("baskets").alias("baskets"))
    return pairs.join(single.toDF("product_a", "baskets_a"), "product_a").join(single.toDF("product_b", "baskets_b"), "product_b").select(
        "product_a", "product_b", "baskets", "baskets_a", "baskets_b")


def linked_product_clicks(reqs: DataFrame, log: DataFrame) -> DataFrame:
    """Per product page and suggestion on it: views that showed it, and those whose user opened it next.

    The next page is the user's next product view unless a logout lies between. Suggestions come from
    the Valid linked-products replies of the view itself.
    """
    is_view = F.col("flow") == "product"
    steps = reqs.where(F.col("flow").isin("product", "logout")).select(
        "user_id", *ORDER, F.struct(is_view.alias("view"), "seq", "product_id").alias("_r"))
    followed = previous_rows(steps, ["user_id"], ORDER, "_r").where(F.col("_r.view") & F.col("prev1.view")).select(
        F.col("prev1.seq").alias("_view"), F.col("_r.product_id").alias("_next"))
    replies = with_payload(log.where((F.col("action") == "CatalogLinkedProductsDbRep") & (F.col("status") == "Valid")))
    shown = replies.select("user_id", "request_id", "ts", F.explode(elements(F.col(PAYLOAD), "products")).alias("_p")).select(
        "user_id", "request_id", "ts", product_id_of(F.col("_p")).alias("linked_id")).where("linked_id IS NOT NULL").distinct()
    views = reqs.where(is_view & F.col("product_id").isNotNull()).select(
        "user_id", "request_id", "ts", F.col("seq").alias("_view"), "product_id")
    counted = shown.join(views, ["user_id", "request_id", "ts"]).join(followed, "_view", "left").groupBy("product_id", "linked_id").agg(
        F.count("*").alias("shown"), F.count_if(F.col("_next") == F.col("linked_id")).cast("long").alias("opened"))
    return counted.withColumn("open_share", F.col("opened") / F.col("shown"))


# Reference SQL (DuckDB): carts are replayed move by move, restarting at each reservation.
PRODUCTS_ORDERED_TOGETHER_SQL = over_uses("""
, reserves AS (SELECT user_id, ts, seq FROM reqs WHERE flow = 'order' AND action_type = 'Reserve' AND status = 'Valid'),
moves AS (
    SELECT m.user_id, m.product_id, r.seq AS basket, CASE m.cart_action WHEN 'Add' THEN 1 ELSE -1 END AS d,
           row_number() OVER (PARTITION BY m.user_id, m.product_id, r.seq ORDER BY m.ts, m.seq) AS n
    FROM reqs m
    JOIN LATERAL (SELECT seq FROM reserves r WHERE r.user_id = m.user_id AND (r.ts, r.seq) > (m.ts, m.seq)
                  ORDER BY r.ts, r.seq LIMIT 1) r ON true
    WHERE m.flow = 'cart_action' AND m.status = 'Valid' AND m.cart_action IN ('Add', 'Remove') AND m.product_id IS NOT NULL
), walk AS (
    SELECT user_id, product_id, basket, n, greatest(d, 0) AS q FROM moves WHERE n = 1
    UNION ALL
    SELECT w.user_id, w.product_id, w.basket, m.n, greatest(w.q + m.d, 0)
    FROM walk w JOIN moves m ON m.user_id = w.user_id AND m.product_id = w.product_id AND m.basket = w.basket AND m.n = w.n + 1
), items AS (SELECT basket, product_id FROM walk GROUP BY user_id, basket, product_id HAVING arg_max(q, n) > 0),
single AS (SELECT product_id, count(*) AS n FROM items GROUP BY product_id)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS baskets,
       any_value(x.n) AS baskets_a, any_value(y.n) AS baskets_b
FROM items a JOIN items b ON a.basket = b.basket AND a.product_id < b.product_id
JOIN single x ON x.product_id = a.product_id JOIN single y ON y.product_id = b.product_id
GROUP BY a.product_id, b.product_id
""")

_LINKED_ID = """coalesce(
    CASE WHEN json_type(p, '$.productId') IN ('BIGINT', 'UBIGINT') THEN try_cast(json_extract(p, '$.productId')::VARCHAR AS BIGINT) END,
    CASE WHEN json_type(p, '$.productId.productId') IN ('BIGINT', 'UBIGINT')
         THEN try_cast(json_extract(p, '$.productId.productId')::VARCHAR AS BIGINT) END)"""

LINKED_PRODUCT_CLICKS_SQL = over_uses(f"""
, steps AS (
    SELECT *, lead(flow) OVER w AS next_flow, lead(product_id) OVER w AS next_product FROM reqs WHERE flow IN ('product', 'logout')
    WINDOW w AS (PARTITION BY user_id ORDER BY ts, seq)
), shown AS (
    SELECT DISTINCT user_id, request_id, ts, {_LINKED_ID} AS linked_id
    FROM (SELECT user_id, request_id, ts, unnest(json_extract(data, '$.products[*]')) AS p FROM log
          WHERE action = 'CatalogLinkedProductsDbRep' AND status = 'Valid')
)
SELECT v.product_id, s.linked_id, count(*) AS shown,
       count(*) FILTER (WHERE next_flow = 'product' AND next_product = linked_id) AS opened,
       count(*) FILTER (WHERE next_flow = 'product' AND next_product = linked_id) / count(*) AS open_share
FROM steps v JOIN shown s ON s.user_id = v.user_id AND s.request_id = v.request_id AND s.ts = v.ts
WHERE v.flow = 'product' AND v.product_id IS NOT NULL AND s.linked_id IS NOT NULL
GROUP BY v.product_id, s.linked_id
""")
