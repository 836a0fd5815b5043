"""DuckDB SQL equivalents of the pricing and market basket queries."""

from stallbook.queries.shared_sql import LAST_12_MONTHS, mean

RESALE_MARGIN = """
    SELECT s.id AS sale_id, p.id AS purchase_id, s.item, s.amount, p.amount AS cost,
           s.amount - p.amount AS margin, (s.sale_date::DATE - p.sale_date::DATE)::INT AS days_held
    FROM shop_sales s ASOF JOIN (
        FROM shop_purchases QUALIFY id = max(id) OVER (PARTITION BY item, sale_date)) p
      ON p.item = s.item AND s.sale_date >= p.sale_date"""

CHEAPEST_SUPPLIERS = f"""
    WITH priced AS (FROM shop_purchases WHERE amount > 0 AND {LAST_12_MONTHS})
    SELECT *, spent - purchases * best_price AS saving
    FROM (SELECT item, count(DISTINCT vendor) AS sellers, count(*) AS purchases,
                 sum(amount)::BIGINT AS spent
          FROM priced GROUP BY item)
    JOIN (SELECT item, vendor, {mean("sum(amount)", "count(*)")} AS best_price
          FROM priced GROUP BY item, vendor HAVING count(*) >= 2
          QUALIFY row_number() OVER (PARTITION BY item ORDER BY best_price, vendor) = 1)
    USING (item)
    WHERE sellers > 1 AND saving > 0"""

PRICE_OUTLIERS = """
    SELECT id, item, amount, median_price, if(amount > median_price, 'high', 'low') AS direction
    FROM (SELECT *, year(sale_date) AS sold_in FROM shop_sales) JOIN (
        SELECT item, year(sale_date) AS sold_in, median(amount) AS median_price
        FROM shop_sales WHERE amount > 0 GROUP BY 1, 2 HAVING count(*) >= 5) USING (item, sold_in)
    WHERE amount >= 5 * median_price OR 5 * amount <= median_price"""

_BASKETS = """
    members AS MATERIALIZED (
        SELECT DISTINCT dense_rank() OVER (ORDER BY customer_id, vendor, sale_date::DATE) AS basket,
               item
        FROM shop_sales),
    total AS (SELECT max(basket) FROM members)"""

ITEMS_BOUGHT_TOGETHER = f"""
    WITH {_BASKETS},
    counted AS (SELECT *, count(*) OVER (PARTITION BY item) AS holding FROM members)
    SELECT a.item,
           row_number() OVER (PARTITION BY a.item ORDER BY count(*) DESC, b.item)::INT
               AS "position",
           b.item AS companion, count(*) AS together, count(*) / a.holding AS confidence,
           count(*) / a.holding / (b.holding / (FROM total)) AS lift
    FROM counted a JOIN counted b ON a.basket = b.basket AND a.item <> b.item
    GROUP BY a.item, b.item, a.holding, b.holding HAVING count(*) >= 2
    QUALIFY "position" <= 5"""

FREQUENT_BUNDLES = f"""
    WITH RECURSIVE {_BASKETS},
    found AS (
        SELECT basket, [item] AS items, count(*) OVER (PARTITION BY item) AS baskets FROM members
        UNION ALL
        SELECT basket, list_append(items, item), count(*) OVER (PARTITION BY items, item)
        FROM found JOIN members USING (basket)
        WHERE item > items[-1] AND baskets >= 3 AND baskets * 5000 >= (FROM total))
    SELECT array_to_string(items, ' + ') AS bundle, len(items)::INT AS size, baskets,
           baskets / (FROM total) AS support
    FROM (SELECT DISTINCT items, baskets FROM found)
    WHERE len(items) > 1 AND baskets >= 3 AND baskets * 5000 >= (FROM total)"""
