"""The silver layer: the orders table and the star schema (one fact, two dimensions).

All sales, customer and delivery analytics read these frames. They are plain
projections of the current state (see ``vitrine.operators.cdc``) with code
labels attached. Code tables are a few dozen rows; after a row-count check
they are broadcast explicitly (``operators.cdc.CodeTables``), so a low-
cardinality code column never becomes a shuffle key. The customer and product
dimensions grow with the business and are left to the planner (broadcast
while small, shuffled joins beyond ``spark.sql.autoBroadcastJoinThreshold``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.model import MONEY
from vitrine.operators.cdc import CodeTables

# Month of the order date: the folder layout of published order tables, so a
# date-range filter prunes whole months (see ``with_order_month``).
ORDER_MONTH = "mes_pedido"
DELIVERED = "Entregue"
NOT_DELIVERED = "Não Entregue"
YES_LABEL = "Sim"


def with_order_month(orders: DataFrame) -> DataFrame:
    """Add ``mes_pedido`` (first day of the order's month) as a layout column."""
    return orders.withColumn(ORDER_MONTH, F.trunc("data_pedido", "month"))


def code_labels(lookups, table: str, label: str, key: str) -> DataFrame:
    """The ``(key, label)`` pairs of one code table, re-deliveries removed.

    ``lookups`` is the raw ``lookups`` frame or an already checked
    ``CodeTables``; the pairs come back broadcast-hinted when the code tables
    are within their size bound.
    """
    return CodeTables.of(lookups).labels(table, label, key)


def silver_orders(orders: DataFrame, bronze_stamp: DataFrame | None = None) -> DataFrame:
    """Silver orders: current orders with a non-negative total.

    ``orders`` is the current state of the orders (``current_orders``). When it
    carries ``ingestion_ts_utc`` (the bronze stamp of the winning version) that
    column is kept; otherwise ``bronze_stamp`` must supply it by ``id``.
    """
    kept = orders.where(F.col("total") >= 0)
    if "ingestion_ts_utc" not in orders.columns:
        kept = kept.join(bronze_stamp.select("id", "ingestion_ts_utc"), "id", "left")
    return kept.select("id", "id_cliente", "data_pedido", F.col("total").cast(MONEY),
                       "id_status", "id_forma_pagamento", "id_canalvenda",
                       "ingestion_ts_utc")


def dim_customer(customers: DataFrame, lookups) -> DataFrame:
    """Customer dimension: one row per current customer, gender labelled."""
    lookups = CodeTables.of(lookups)
    genders = code_labels(lookups, "generocliente", "genero", "id_genero")
    return (customers
            .join(genders, "id_genero", "left")
            .select(F.col("id").alias("id_cliente"),
                    F.concat(F.col("nome"), F.lit(" "), F.col("sobrenome"))
                    .alias("nome_completo"),
                    "email", "cidade", "estado", "genero", "data_cadastro"))


def dim_product(products: DataFrame, lookups) -> DataFrame:
    """Product dimension: one row per current product, category and brand labelled."""
    lookups = CodeTables.of(lookups)
    categories = code_labels(lookups, "categorias", "categoria", "id_categoria")
    brands = code_labels(lookups, "marcas", "marca", "id_marca")
    return (products
            .join(categories, "id_categoria", "left")
            .join(brands, "id_marca", "left")
            .select(F.col("id").alias("id_produto"), F.col("nome").alias("nome_produto"),
                    "categoria", "marca", "estoque"))


def fact_order(orders: DataFrame, lookups) -> DataFrame:
    """Order fact: one row per current order with ``total >= 0``.

    Labels channel and status, derives ``status_entrega`` from the delivered
    flag and ``dias_em_transporte`` (dispatch to delivery; negative when the
    stored delivery precedes dispatch, NULL while either date is missing).
    Orders whose customer or product is unknown stay.
    """
    lookups = CodeTables.of(lookups)
    channels = code_labels(lookups, "canalvenda", "canal_venda", "id_canalvenda")
    statuses = code_labels(lookups, "status", "status_pedido", "id_status")
    delivered = code_labels(lookups, "entregue", "entregue_label", "id_entregue")
    return (orders
            .where(F.col("total") >= 0)
            .join(channels, "id_canalvenda", "left")
            .join(statuses, "id_status", "left")
            .join(delivered, "id_entregue", "left")
            .select(F.col("id").alias("id_pedido"), "id_cliente", "id_produto",
                    "data_pedido", "quantidade",
                    F.col("frete").cast(MONEY).alias("frete"),
                    F.col("total").cast(MONEY).alias("total_pedido"),
                    "canal_venda", "status_pedido",
                    F.when(F.col("entregue_label") == YES_LABEL, F.lit(DELIVERED))
                    .otherwise(F.lit(NOT_DELIVERED)).alias("status_entrega"),
                    "data_entrega",
                    F.datediff("data_entrega", "data_envio").alias("dias_em_transporte")))


# Reference SQL (DuckDB) over the raw tables, registered as views under their
# own names. Tests compare the DataFrame plans above with these statements.
def with_ctes(*ctes: str, select: str) -> str:
    """Join CTE definitions and a final SELECT into one statement."""
    return "WITH " + ",\n".join(ctes) + "\n" + select


CURRENT_ORDERS_CTE = """current_orders AS (
  SELECT id, id_cliente, id_produto, quantidade, CAST(subtotal AS DECIMAL(18,2)) AS subtotal,
         data_pedido, id_canalvenda, CAST(frete AS DECIMAL(18,2)) AS frete,
         CAST(valor_desconto AS DECIMAL(18,2)) AS valor_desconto,
         CAST(total AS DECIMAL(18,2)) AS total, id_forma_pagamento, id_status,
         endereco_entrega, data_envio, data_entrega, id_entregue, change_seq
  FROM pedidos
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY change_seq DESC) = 1)"""

CURRENT_CUSTOMERS_CTE = """current_customers AS (
  SELECT id, nome, sobrenome, id_genero, id_estadocivil, email, cpf, telefone, endereco,
         bairro, cidade, estado, cep, data_cadastro, id_emailmarketing, change_seq
  FROM clientes
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY change_seq DESC) = 1)"""

CURRENT_PRODUCTS_CTE = """current_products AS (
  SELECT id, sku, nome, descricao, CAST(preco AS DECIMAL(18,2)) AS preco,
         CAST(preco_custo AS DECIMAL(18,2)) AS preco_custo, margem, tamanho, estoque,
         id_categoria, id_marca, modelo, id_genero, cor, change_seq
  FROM produtos
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY change_seq DESC) = 1)"""

CURRENT_LINES_CTE = """current_lines AS (
  SELECT id, id_pedido, id_produto, quantidade,
         CAST(preco_unitario AS DECIMAL(18,2)) AS preco_unitario,
         CAST(subtotal AS DECIMAL(18,2)) AS subtotal
  FROM itenspedido
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY change_seq DESC) = 1)"""

CODES_CTE = """codes AS (SELECT DISTINCT lookup, id, nome FROM lookups)"""

FACT_ORDER_CTE = """fact AS (
  SELECT o.id AS id_pedido, o.id_cliente, o.id_produto, o.data_pedido, o.quantidade,
         o.frete, o.total AS total_pedido, ch.nome AS canal_venda, st.nome AS status_pedido,
         CASE WHEN en.nome = 'Sim' THEN 'Entregue' ELSE 'Não Entregue' END AS status_entrega,
         o.data_entrega,
         CAST(date_diff('day', o.data_envio, o.data_entrega) AS INTEGER) AS dias_em_transporte
  FROM current_orders o
  LEFT JOIN codes ch ON ch.lookup = 'canalvenda' AND ch.id = o.id_canalvenda
  LEFT JOIN codes st ON st.lookup = 'status' AND st.id = o.id_status
  LEFT JOIN codes en ON en.lookup = 'entregue' AND en.id = o.id_entregue
  WHERE o.total >= 0)"""

DIM_CUSTOMER_CTE = """dim_customer AS (
  SELECT c.id AS id_cliente, c.nome || ' ' || c.sobrenome AS nome_completo, c.email,
         c.cidade, c.estado, g.nome AS genero, c.data_cadastro
  FROM current_customers c
  LEFT JOIN codes g ON g.lookup = 'generocliente' AND g.id = c.id_genero)"""

DIM_PRODUCT_CTE = """dim_product AS (
  SELECT p.id AS id_produto, p.nome AS nome_produto, ca.nome AS categoria,
         ma.nome AS marca, p.estoque
  FROM current_products p
  LEFT JOIN codes ca ON ca.lookup = 'categorias' AND ca.id = p.id_categoria
  LEFT JOIN codes ma ON ma.lookup = 'marcas' AND ma.id = p.id_marca)"""

# The CTE chains most queries start from.
FACT_CTES = (CURRENT_ORDERS_CTE, CODES_CTE, FACT_ORDER_CTE)
FACT_CUSTOMER_CTES = FACT_CTES + (CURRENT_CUSTOMERS_CTE, DIM_CUSTOMER_CTE)
FACT_PRODUCT_CTES = FACT_CTES + (CURRENT_PRODUCTS_CTE, DIM_PRODUCT_CTE)

FACT_ORDER_SQL = with_ctes(*FACT_CTES, select="SELECT * FROM fact")
DIM_CUSTOMER_SQL = with_ctes(CURRENT_CUSTOMERS_CTE, CODES_CTE, DIM_CUSTOMER_CTE,
                             select="SELECT * FROM dim_customer")
DIM_PRODUCT_SQL = with_ctes(CURRENT_PRODUCTS_CTE, CODES_CTE, DIM_PRODUCT_CTE,
                            select="SELECT * FROM dim_product")
CURRENT_ORDERS_SQL = with_ctes(CURRENT_ORDERS_CTE, select="SELECT * FROM current_orders")
CURRENT_CUSTOMERS_SQL = with_ctes(CURRENT_CUSTOMERS_CTE,
                                  select="SELECT * FROM current_customers")
CURRENT_PRODUCTS_SQL = with_ctes(CURRENT_PRODUCTS_CTE, select="SELECT * FROM current_products")
CURRENT_LINES_SQL = with_ctes(CURRENT_LINES_CTE, select="SELECT * FROM current_lines")
SILVER_ORDERS_SQL = with_ctes(
    CURRENT_ORDERS_CTE,
    select="""SELECT id, id_cliente, data_pedido, total, id_status, id_forma_pagamento,
       id_canalvenda FROM current_orders WHERE total >= 0""")
