"""The shop's business rules as table transforms.

The source application applied these row by row while loading; here each one
is a projection or a join over whole tables, so the same rule can price a
million orders or re-price the history after a rule change. Money is exact
``decimal(18,2)`` with half-up rounding to the cent.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.model import ENTREGUE_NO, ENTREGUE_YES, MONEY, STATUS_DELIVERED, STATUS_SHIPPED

# Pricing rule constants: free freight for these customer states (exact,
# case-sensitive match), otherwise a flat fee; a discount rate above a
# subtotal threshold.
FREE_FREIGHT_STATES = ("SP", "RJ")
FLAT_FREIGHT = Decimal("12.50")
DISCOUNT_RATE = Decimal("0.10")
DISCOUNT_ABOVE = Decimal("200.00")
ZERO = Decimal("0.00")


def money(value) -> Column:
    """A literal or column as ``decimal(18,2)``."""
    return (value if isinstance(value, Column) else F.lit(value)).cast(MONEY)


def freight(estado: Column) -> Column:
    """0.00 for a customer in SP or RJ (exactly as stored), else 12.50; NULL pays."""
    return F.when(estado.isin(*FREE_FREIGHT_STATES), money(ZERO)).otherwise(money(FLAT_FREIGHT))


def discount(subtotal: Column) -> Column:
    """10% of the subtotal, half up to the cent, when the subtotal exceeds 200.00."""
    return F.when(subtotal > money(DISCOUNT_ABOVE),
                  F.round(subtotal * F.lit(DISCOUNT_RATE), 2).cast(MONEY)) \
        .otherwise(money(ZERO))


def order_total(subtotal: Column, frete: Column, desconto: Column) -> Column:
    """subtotal + freight - discount."""
    return (subtotal + frete - desconto).cast(MONEY)


def _customer_state(customers: DataFrame) -> DataFrame:
    return customers.select(F.col("id").alias("_cid"), F.col("estado"))


def price_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Freight, discount and total of each order from its subtotal and customer state."""
    joined = orders.join(_customer_state(customers),
                         orders["id_cliente"] == F.col("_cid"), "left")
    frete = freight(F.col("estado"))
    desconto = discount(F.col("subtotal"))
    return joined.select("id", "subtotal", "estado", frete.alias("frete"),
                         desconto.alias("valor_desconto"),
                         order_total(F.col("subtotal"), frete, desconto).alias("total"))


def delivery_address(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """'{endereco}, {bairro} - {cidade} - {estado}' of each order's customer; NULL if any part is."""
    parts = customers.select(F.col("id").alias("_cid"), "endereco", "bairro", "cidade", "estado")
    joined = orders.select("id", "id_cliente").join(
        parts, F.col("id_cliente") == F.col("_cid"), "left")
    text = F.concat(F.col("endereco"), F.lit(", "), F.col("bairro"), F.lit(" - "),
                    F.col("cidade"), F.lit(" - "), F.col("estado"))
    return joined.select("id", text.alias("endereco_entrega"))


def fulfilment_columns(status: Column, envio: Column, entrega: Column) -> list[Column]:
    """``data_envio``, ``data_entrega`` and ``id_entregue`` consistent with a status."""
    return [F.when(status.isin(STATUS_SHIPPED, STATUS_DELIVERED), envio).alias("data_envio"),
            F.when(status == STATUS_DELIVERED, entrega).alias("data_entrega"),
            F.when(status == STATUS_DELIVERED, F.lit(ENTREGUE_YES))
            .otherwise(F.lit(ENTREGUE_NO)).alias("id_entregue")]


def fulfilment_state(orders: DataFrame) -> DataFrame:
    """Dispatch, delivery and delivered flag made consistent with the status."""
    return orders.select("id", "id_status", *fulfilment_columns(
        F.col("id_status"), F.col("data_envio"), F.col("data_entrega")))


def line_subtotal(quantidade: Column, preco_unitario: Column) -> Column:
    """Quantity times unit price, half up to the cent."""
    return F.round(quantidade.cast("decimal(10,0)") * preco_unitario.cast(MONEY), 2).cast(MONEY)


def item_subtotals(lines: DataFrame) -> DataFrame:
    """Each line's recomputed subtotal next to the stored one."""
    return lines.select(
        "id", "quantidade", F.col("preco_unitario").cast(MONEY).alias("preco_unitario"),
        line_subtotal(F.col("quantidade"), F.col("preco_unitario")).alias("subtotal"),
        F.col("subtotal").cast(MONEY).alias("stored_subtotal"))


def cost_price(preco: Column, margem: Column) -> Column:
    """price * (1 - margin), the margin taken to 2 decimals, half up to the cent."""
    margin = margem.cast("decimal(4,2)")
    return F.round(preco.cast(MONEY) * (F.lit(Decimal(1)) - margin), 2).cast(MONEY)


def product_name(marca: Column, modelo: Column) -> Column:
    """'{brand} {model}'; NULL when either part is."""
    return F.concat(marca, F.lit(" "), modelo)


def product_costing(products: DataFrame, lookups) -> DataFrame:
    """Product name from brand and model; cost price from price and margin."""
    from vitrine.plans.silver import code_labels
    brands = code_labels(lookups, "marcas", "marca", "id_marca")
    return (products.join(brands, "id_marca", "left")
            .select("id", product_name(F.col("marca"), F.col("modelo")).alias("nome"),
                    F.col("preco").cast(MONEY).alias("preco"), "margem",
                    cost_price(F.col("preco"), F.col("margem")).alias("preco_custo")))


# What follows the stem in a conforming e-mail: four digits, '@', a lower-case domain.
EMAIL_SUFFIX_PATTERN = r"^[0-9]{4}@[a-z0-9-]+(\.[a-z0-9-]+)+\z"


def email_stem(nome: Column, sobrenome: Column) -> Column:
    """First name then surname, lower-cased, keeping only ASCII letters and digits."""
    return F.regexp_replace(F.lower(F.concat(nome, sobrenome)), "[^a-z0-9]", "")


def customer_contacts(customers: DataFrame) -> DataFrame:
    """E-mail stem from the name and whether the stored e-mail follows it.

    A conforming e-mail is the stem, four digits, '@' and a domain, with no
    change of case and no spaces.
    """
    stem = email_stem(F.col("nome"), F.col("sobrenome"))
    rest = F.substring(F.col("email"), F.length(stem) + 1, F.length("email"))
    ok = F.coalesce(F.col("email").startswith(stem) & rest.rlike(EMAIL_SUFFIX_PATTERN), F.lit(False))
    return customers.select("id", stem.alias("email_stem"), ok.alias("email_ok"))


def line_totals(lines: DataFrame) -> DataFrame:
    """Quantity and subtotal summed per order over its current lines."""
    return (lines.groupBy(F.col("id_pedido").alias("_oid"))
            .agg(F.sum("quantidade").cast("int").alias("_qty"),
                 F.sum(F.col("subtotal").cast(MONEY)).cast(MONEY).alias("_subtotal")))


RECONCILED = ("quantidade", "subtotal", "frete", "valor_desconto", "total")


def _with_line_values(orders: DataFrame, lines: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders plus ``_has_lines`` and ``_new_<column>`` for the five reconciled columns.

    One pass: the line totals (aggregated per order) and the customer's state
    are joined onto the orders; the order side keeps its partitioning by id,
    so the line-total join adds no shuffle of the orders.
    """
    totals = line_totals(lines)
    joined = (orders
              .join(totals, orders["id"] == F.col("_oid"), "left")
              .join(_customer_state(customers).withColumnRenamed("estado", "_estado"),
                    F.col("id_cliente") == F.col("_cid"), "left"))
    subtotal = F.col("_subtotal")
    frete = freight(F.col("_estado"))
    desconto = discount(subtotal)
    new = {
        "quantidade": F.col("_qty"),
        "subtotal": subtotal,
        "frete": frete,
        "valor_desconto": desconto,
        "total": order_total(subtotal, frete, desconto),
    }
    return joined.select(
        *orders.columns, F.col("_oid").isNotNull().alias("_has_lines"),
        *[new[c].cast(orders.schema[c].dataType).alias(f"_new_{c}") for c in RECONCILED])


def reconcile_orders(orders: DataFrame, lines: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders with quantity, subtotal, freight, discount and total re-derived from lines.

    Orders with at least one line get the sums of their lines and the pricing
    rule; orders without lines keep all five values as stored. Every other
    column passes through unchanged, so the result has the orders' schema.
    Lines that name no order are ignored. Re-applying it changes nothing.
    """
    both = _with_line_values(orders, lines, customers)
    return both.select(*[
        F.when(F.col("_has_lines"), F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c)
        if c in RECONCILED else F.col(c)
        for c in orders.columns])


def reconcile_drift(orders: DataFrame, lines: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders whose stored amounts differ from what reconciliation gives.

    Only orders with lines can differ (the others are left as stored); values
    are compared as ``decimal(18,2)``, a NULL against a value counting as a
    difference.
    """
    both = _with_line_values(orders, lines, customers)
    differs = None
    for c in RECONCILED:
        cond = ~F.col(c).eqNullSafe(F.col(f"_new_{c}"))
        differs = cond if differs is None else differs | cond
    cols = [F.col("id")]
    for c in RECONCILED:
        cols += [F.col(c).alias(f"stored_{c}"), F.col(f"_new_{c}").alias(f"new_{c}")]
    return both.where(F.col("_has_lines") & differs).select(*cols)


# Reference SQL (DuckDB) over the raw tables, registered as views under their names.
def _sql():
    from vitrine.plans.silver import (CODES_CTE, CURRENT_CUSTOMERS_CTE, CURRENT_LINES_CTE,
                                      CURRENT_ORDERS_CTE, CURRENT_PRODUCTS_CTE, with_ctes)
    pricing = """
      CASE WHEN c.estado IN ('SP', 'RJ') THEN 0.00 ELSE 12.50 END AS frete,
      CASE WHEN {s} > 200.00 THEN round({s} * 0.10, 2) ELSE 0.00 END AS valor_desconto"""
    price = with_ctes(CURRENT_ORDERS_CTE, CURRENT_CUSTOMERS_CTE, f"""priced AS (
      SELECT o.id, o.subtotal, c.estado, {pricing.format(s='o.subtotal')}
      FROM current_orders o LEFT JOIN current_customers c ON c.id = o.id_cliente)""",
                      select="""SELECT id, subtotal, estado, CAST(frete AS DECIMAL(18,2)) AS frete,
      CAST(valor_desconto AS DECIMAL(18,2)) AS valor_desconto,
      CAST(subtotal + frete - valor_desconto AS DECIMAL(18,2)) AS total FROM priced""")
    address = with_ctes(CURRENT_ORDERS_CTE, CURRENT_CUSTOMERS_CTE, select="""
SELECT o.id, c.endereco || ', ' || c.bairro || ' - ' || c.cidade || ' - ' || c.estado
         AS endereco_entrega
FROM current_orders o LEFT JOIN current_customers c ON c.id = o.id_cliente""")
    fulfilment = with_ctes(CURRENT_ORDERS_CTE, select="""
SELECT id, id_status, CASE WHEN id_status IN (3, 4) THEN data_envio END AS data_envio,
       CASE WHEN id_status = 4 THEN data_entrega END AS data_entrega,
       CASE WHEN id_status = 4 THEN 1 ELSE 2 END AS id_entregue
FROM current_orders""")
    subtotals = with_ctes(CURRENT_LINES_CTE, select="""
SELECT id, quantidade, preco_unitario,
       CAST(round(quantidade * preco_unitario, 2) AS DECIMAL(18,2)) AS subtotal,
       subtotal AS stored_subtotal
FROM current_lines""")
    reconciled_cte = f"""reconciled AS (
  SELECT o.id, o.id_produto,
         CASE WHEN t.id_pedido IS NULL THEN o.quantidade ELSE CAST(t.qty AS INTEGER) END AS quantidade,
         CASE WHEN t.id_pedido IS NULL THEN o.subtotal ELSE t.sub END AS subtotal,
         CASE WHEN t.id_pedido IS NULL THEN o.frete
              WHEN c.estado IN ('SP', 'RJ') THEN 0.00 ELSE 12.50 END AS frete,
         CASE WHEN t.id_pedido IS NULL THEN o.valor_desconto
              WHEN t.sub > 200.00 THEN round(t.sub * 0.10, 2) ELSE 0.00 END AS valor_desconto,
         o.total AS stored_total, t.id_pedido IS NOT NULL AS has_lines
  FROM current_orders o
  LEFT JOIN (SELECT id_pedido, sum(quantidade) AS qty, sum(subtotal) AS sub
             FROM current_lines GROUP BY id_pedido) t ON t.id_pedido = o.id
  LEFT JOIN current_customers c ON c.id = o.id_cliente)"""
    final_cols = """id, id_produto, quantidade, CAST(subtotal AS DECIMAL(18,2)) AS subtotal,
       CAST(frete AS DECIMAL(18,2)) AS frete, CAST(valor_desconto AS DECIMAL(18,2)) AS valor_desconto,
       CAST(CASE WHEN has_lines THEN subtotal + frete - valor_desconto ELSE stored_total END
            AS DECIMAL(18,2)) AS total"""
    reconcile = with_ctes(CURRENT_ORDERS_CTE, CURRENT_LINES_CTE, CURRENT_CUSTOMERS_CTE,
                          reconciled_cte, select=f"SELECT {final_cols} FROM reconciled")
    drift = with_ctes(CURRENT_ORDERS_CTE, CURRENT_LINES_CTE, CURRENT_CUSTOMERS_CTE,
                      reconciled_cte, f"new AS (SELECT {final_cols} FROM reconciled WHERE has_lines)",
                      select="""
SELECT o.id, o.quantidade AS stored_quantidade, n.quantidade AS new_quantidade,
       o.subtotal AS stored_subtotal, n.subtotal AS new_subtotal,
       o.frete AS stored_frete, n.frete AS new_frete,
       o.valor_desconto AS stored_valor_desconto, n.valor_desconto AS new_valor_desconto,
       o.total AS stored_total, n.total AS new_total
FROM current_orders o JOIN new n ON n.id = o.id
WHERE o.quantidade IS DISTINCT FROM n.quantidade OR o.subtotal IS DISTINCT FROM n.subtotal
   OR o.frete IS DISTINCT FROM n.frete OR o.valor_desconto IS DISTINCT FROM n.valor_desconto
   OR o.total IS DISTINCT FROM n.total""")
    costing = with_ctes(CURRENT_PRODUCTS_CTE, CODES_CTE, select="""
SELECT p.id, m.nome || ' ' || p.modelo AS nome, p.preco, p.margem,
       CAST(round(p.preco * (1 - CAST(p.margem AS DECIMAL(4,2))), 2) AS DECIMAL(18,2)) AS preco_custo
FROM current_products p LEFT JOIN codes m ON m.lookup = 'marcas' AND m.id = p.id_marca""")
    contacts = with_ctes(CURRENT_CUSTOMERS_CTE, select="""
SELECT id, stem AS email_stem,
       coalesce(regexp_full_match(email, stem || '[0-9]{4}@[a-z0-9-]+(\\.[a-z0-9-]+)+'), false)
         AS email_ok
FROM (SELECT id, email, regexp_replace(lower(nome || sobrenome), '[^a-z0-9]', '', 'g') AS stem
      FROM current_customers)""")
    return price, address, fulfilment, subtotals, reconcile, drift, costing, contacts


(PRICE_ORDERS_SQL, DELIVERY_ADDRESS_SQL, FULFILMENT_STATE_SQL, ITEM_SUBTOTALS_SQL,
 RECONCILE_ORDERS_SQL, RECONCILE_DRIFT_SQL, PRODUCT_COSTING_SQL, CUSTOMER_CONTACTS_SQL) = _sql()
