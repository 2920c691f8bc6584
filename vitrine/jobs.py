"""Runnable jobs: each takes ``(spark, raw_root)`` and returns a DataFrame.

``raw_root`` is the folder holding the raw tables as ``<table>.parquet``.
Every job reads the whole raw tables it needs, builds the current state and
the silver frames as one lazy plan, and runs the query. The sales, customer and
delivery queries also accept the folder of a published lake, and pass options
such as ``start``, ``end`` or ``limit`` on to the query. Jobs that must leave a
table behind write it under a fresh folder of the application's shared root (see
``vitrine.session.work_dir``) and return what they read back.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.operators import audit, quality, rules
from vitrine.operators.cdc import current_rows
from vitrine.plans import (baskets, cohorts, contacts, cube, delivery, forecast, generate, gold, load_run, margin,
                           migration, people, refresh, repurchase, restatement, rfv, sales, silver)
from vitrine.session import reusable, work_dir
from vitrine.shop import Shop, SilverShop, open_shop
from vitrine.sources import codes, jdbc
from vitrine.sources.raw import read_raw
from vitrine.sources.tables import Lakehouse
from vitrine.streaming import bronze, changes, history


def _lakehouse(spark: SparkSession, purpose: str) -> Lakehouse:
    return Lakehouse(spark, work_dir(spark, purpose))


# Current state -------------------------------------------------------------

def cdc_current_orders(spark: SparkSession, raw_root: str) -> DataFrame:
    """Current orders, written as a new snapshot of the current-orders table."""
    rows = current_rows(Shop(spark, raw_root).raw.pedidos, "pedidos", whole=True)
    return _lakehouse(spark, "current").replace(rows, "current", "pedidos")


def cdc_current_customers(spark: SparkSession, raw_root: str) -> DataFrame:
    """Current customers, written as a new snapshot of the current-customers table."""
    rows = current_rows(Shop(spark, raw_root).raw.clientes, "clientes", whole=True)
    return _lakehouse(spark, "current").replace(rows, "current", "clientes")


def cdc_current_products(spark: SparkSession, raw_root: str) -> DataFrame:
    """Current products, written as a new snapshot of the current-products table."""
    rows = current_rows(Shop(spark, raw_root).raw.produtos, "produtos", whole=True)
    return _lakehouse(spark, "current").replace(rows, "current", "produtos")


def current_order_lines(spark: SparkSession, raw_root: str) -> DataFrame:
    """Current order lines without re-deliveries."""
    return Shop(spark, raw_root).current_lines


# Silver star schema --------------------------------------------------------

def fact_order(spark: SparkSession, raw_root: str) -> DataFrame:
    """The order fact, published as silver ``fact_pedido`` and read back."""
    shop = Shop(spark, raw_root)
    published = _lakehouse(spark, "silver").replace(
        silver.with_order_month(shop.fact), "silver", "fact_pedido",
        partition_by=[silver.ORDER_MONTH])
    return published.drop(silver.ORDER_MONTH)


def dim_customer(spark: SparkSession, raw_root: str) -> DataFrame:
    """The customer dimension, published as silver ``dim_cliente`` and read back."""
    shop = Shop(spark, raw_root)
    return _lakehouse(spark, "silver").replace(shop.customers, "silver", "dim_cliente")


def dim_product(spark: SparkSession, raw_root: str) -> DataFrame:
    """The product dimension, published as silver ``dim_produto`` and read back."""
    shop = Shop(spark, raw_root)
    return _lakehouse(spark, "silver").replace(shop.products, "silver", "dim_produto")


# Customer segmentation -----------------------------------------------------

def rfv_segments(spark: SparkSession, raw_root: str, **options) -> DataFrame:
    """RFV scores, segment and action for every customer, biggest spenders first."""
    shop = open_shop(spark, raw_root)
    return rfv.rfv_segments(shop.customers, shop.fact, **options)


def rfv_segment_summary(spark: SparkSession, raw_root: str, **options) -> DataFrame:
    """Customers, revenue, mean ticket and share per RFV segment."""
    shop = open_shop(spark, raw_root)
    return rfv.rfv_segment_summary(rfv.rfv_table(shop.customers, shop.fact, **options))


def rfv_overview(spark: SparkSession, raw_root: str, **options) -> DataFrame:
    """One row of customer-base figures from the RFV result."""
    shop = open_shop(spark, raw_root)
    return rfv.rfv_overview(rfv.rfv_table(shop.customers, shop.fact, **options))


def rfv_segment_scores(spark: SparkSession, raw_root: str, **options) -> DataFrame:
    """Mean R, F and V scores per segment."""
    shop = open_shop(spark, raw_root)
    return rfv.rfv_segment_scores(rfv.rfv_table(shop.customers, shop.fact, **options))


def rfv_sample(spark: SparkSession, raw_root: str, **options) -> DataFrame:
    """A fixed-size, seeded sample of scored customers for the score matrix."""
    shop = open_shop(spark, raw_root)
    return rfv.rfv_sample(rfv.rfv_table(shop.customers, shop.fact, **options))


def rfv_score_bands(spark: SparkSession, raw_root: str, **options) -> DataFrame:
    """High, medium and low bands of each customer's three scores."""
    shop = open_shop(spark, raw_root)
    return rfv.rfv_score_bands(rfv.rfv_table(shop.customers, shop.fact, **options))


def rfv_customer_list(spark: SparkSession, raw_root: str, sort_by: str = "valor", n: int = 100,
                      **options) -> DataFrame:
    """The top customers, by default 100 by spend, as a display table."""
    shop = open_shop(spark, raw_root)
    return rfv.rfv_customer_list(rfv.rfv_table(shop.customers, shop.fact, **options), sort_by, n)


def rfv_dashboard(spark: SparkSession, raw_root: str, **options) -> DataFrame:
    """The RFV page: every view from one segmentation, as (view, payload) rows."""
    shop = open_shop(spark, raw_root)
    views = rfv.rfv_dashboard(shop.customers, shop.fact, **options)
    views.pop("rfv")
    return sales.page_rows(views)


# Sales ---------------------------------------------------------------------

def executive_kpis(spark: SparkSession, raw_root: str, **options) -> DataFrame:
    """Period KPIs against the period 90 days earlier."""
    return sales.executive_kpis(open_shop(spark, raw_root).fact, **options)


def daily_sales(spark: SparkSession, raw_root: str, **options) -> DataFrame:
    """Orders, customers, revenue, ticket and units per order day."""
    return sales.daily_sales(open_shop(spark, raw_root).fact, **options)


def top_categories(spark: SparkSession, raw_root: str, **options) -> DataFrame:
    """Top categories by revenue with their revenue share."""
    shop = open_shop(spark, raw_root)
    return sales.top_categories(shop.fact, shop.products, **options)


def sales_by_region(spark: SparkSession, raw_root: str, **options) -> DataFrame:
    """Revenue, customers, orders and units per state and city."""
    shop = open_shop(spark, raw_root)
    return sales.sales_by_region(shop.fact, shop.customers, **options)


def top_products(spark: SparkSession, raw_root: str, **options) -> DataFrame:
    """Top product groups by revenue with stock turnover."""
    shop = open_shop(spark, raw_root)
    return sales.top_products(shop.fact, shop.products, **options)


def brand_turnover(spark: SparkSession, raw_root: str, **options) -> DataFrame:
    """Units sold against stock per brand and category."""
    shop = open_shop(spark, raw_root)
    return sales.brand_turnover(shop.fact, shop.products, **options)


def channel_performance(spark: SparkSession, raw_root: str, **options) -> DataFrame:
    """Sales and delivery success per channel."""
    return sales.channel_performance(open_shop(spark, raw_root).fact, **options)


def revenue_moving_avg(spark: SparkSession, raw_root: str, **options) -> DataFrame:
    """Seven-row moving average of daily revenue."""
    return sales.revenue_moving_avg(sales.daily_sales(open_shop(spark, raw_root).fact, **options))


def kpi_report(spark: SparkSession, raw_root: str, **options) -> DataFrame:
    """KPIs with delivery rate and display texts."""
    return sales.kpi_report(sales.executive_kpis(open_shop(spark, raw_root).fact, **options))


def channel_revenue_index(spark: SparkSession, raw_root: str, **options) -> DataFrame:
    """Each channel's revenue relative to the largest channel."""
    return sales.channel_revenue_index(sales.channel_performance(open_shop(spark, raw_root).fact, **options))


def top_city_state_share(spark: SparkSession, raw_root: str, **options) -> DataFrame:
    """State shares of the five top-selling cities' revenue."""
    shop = open_shop(spark, raw_root)
    return sales.top_city_state_share(sales.sales_by_region(shop.fact, shop.customers, **options))


def product_leaderboard(spark: SparkSession, raw_root: str, **options) -> DataFrame:
    """The ten best-selling product groups as display cards."""
    shop = open_shop(spark, raw_root)
    return sales.product_leaderboard(sales.top_products(shop.fact, shop.products, **options))


def sales_dashboard(spark: SparkSession, raw_root: str, **options) -> DataFrame:
    """The sales page: every view over one shared fact scan, as (view, payload) rows."""
    shop = open_shop(spark, raw_root)
    return sales.page_rows(sales.sales_dashboard(shop.fact, shop.customers, shop.products, **options))


def gold_sales_cube(spark: SparkSession, raw_root: str) -> DataFrame:
    """Publish the silver star schema and build the gold sales cube from it."""
    shop, lake = Shop(spark, raw_root), _lakehouse(spark, "cube")
    lake.replace_many({("silver", "fact_pedido"): silver.with_order_month(shop.fact),
                       ("silver", "dim_cliente"): shop.customers, ("silver", "dim_produto"): shop.products},
                      partition_by={("silver", "fact_pedido"): [silver.ORDER_MONTH]})
    published = SilverShop(spark, lake.root)
    return lake.replace(cube.sales_cube(published.fact, published.customers, published.products),
                        "gold", "cubo_vendas")


def gross_margin(spark: SparkSession, raw_root: str) -> DataFrame:
    """Margin per month and brand, lines costed at the price in force when they were sold."""
    shop = Shop(spark, raw_root)
    return margin.gross_margin(shop.raw.itenspedido, shop.raw.produtos, shop.fact, shop.products)


def revenue_restatement(spark: SparkSession, raw_root: str) -> DataFrame:
    """What every month-end report said about each order month's revenue."""
    return restatement.revenue_restatement(Shop(spark, raw_root).raw.pedidos)


def basket_affinity(spark: SparkSession, raw_root: str) -> DataFrame:
    """Products bought together in one order, with confidence and lift."""
    shop = Shop(spark, raw_root)
    return baskets.basket_affinity(shop.current_lines, shop.current_orders)


# Customers over time ---------------------------------------------------------

def customer_master(spark: SparkSession, raw_root: str) -> DataFrame:
    """Accounts of one person merged; the account-to-person table is published as silver ``mapa_pessoas``."""
    shop = Shop(spark, raw_root)
    customers = reusable(shop.current_customers.select("id", "nome", "sobrenome", "email", "cpf", "change_seq"))
    persons = _lakehouse(spark, "people").replace(people.person_ids(customers), "silver", "mapa_pessoas")
    return people.customer_master(customers, shop.fact, persons)


def cohort_retention(spark: SparkSession, raw_root: str) -> DataFrame:
    """How many customers of each first-purchase month buy in every later month."""
    return cohorts.cohort_retention(open_shop(spark, raw_root).fact)


def repurchase_scores(spark: SparkSession, raw_root: str, **options) -> DataFrame:
    """Each customer's chance to buy again within 90 days."""
    shop = open_shop(spark, raw_root)
    # Training and scoring read the orders several times.
    orders = reusable(shop.fact.select("id_cliente", "data_pedido"))
    return repurchase.repurchase_scores(shop.customers, orders, **options)


# Delivery ------------------------------------------------------------------

def delivery_time_by_channel(spark: SparkSession, raw_root: str, **options) -> DataFrame:
    """Mean order-to-delivery days per channel, fastest first."""
    return delivery.delivery_time_by_channel(open_shop(spark, raw_root).fact, **options)


def delivery_status_mix(spark: SparkSession, raw_root: str, **options) -> DataFrame:
    """Delivered versus not delivered orders with share, transit time and freight."""
    return delivery.delivery_status_mix(open_shop(spark, raw_root).fact, **options)


def delivery_by_state(spark: SparkSession, raw_root: str, **options) -> DataFrame:
    """Deliveries, transit time, fast share and freight per state."""
    shop = open_shop(spark, raw_root)
    return delivery.delivery_by_state(shop.fact, shop.customers, **options)


def delivery_timeline(spark: SparkSession, raw_root: str, **options) -> DataFrame:
    """Transit time, deliveries and freight per order date."""
    return delivery.delivery_timeline(open_shop(spark, raw_root).fact, **options)


def delivery_headline(spark: SparkSession, raw_root: str, **options) -> DataFrame:
    """Headline delivery figures from the fastest channel."""
    return delivery.delivery_headline(
        delivery.delivery_time_by_channel(open_shop(spark, raw_root).fact, **options))


def top_delivery_states(spark: SparkSession, raw_root: str, **options) -> DataFrame:
    """The ten states with most deliveries."""
    shop = open_shop(spark, raw_root)
    return delivery.top_delivery_states(delivery.delivery_by_state(shop.fact, shop.customers, **options))


def delivery_state_report(spark: SparkSession, raw_root: str, **options) -> DataFrame:
    """Per-state delivery figures formatted for display."""
    shop = open_shop(spark, raw_root)
    return delivery.delivery_state_report(delivery.delivery_by_state(shop.fact, shop.customers, **options))


def delivery_dashboard(spark: SparkSession, raw_root: str, **options) -> DataFrame:
    """The delivery page: every view over one shared fact scan, as (view, payload) rows."""
    shop = open_shop(spark, raw_root)
    return sales.page_rows(delivery.delivery_dashboard(shop.fact, shop.customers, **options))


def approx_daily_customers(spark: SparkSession, raw_root: str, **options) -> DataFrame:
    """Orders and approximate distinct customers per day over the whole history."""
    return delivery.approx_daily_customers(open_shop(spark, raw_root).fact, **options)


def delivery_time_quantiles(spark: SparkSession, raw_root: str, **options) -> DataFrame:
    """Approximate median and 90th percentile of transit days per state."""
    shop = open_shop(spark, raw_root)
    return delivery.delivery_time_quantiles(shop.fact, shop.customers, **options)


# Raw, bronze and streaming ----------------------------------------------------

def raw_orders_read(spark: SparkSession, raw_root: str) -> DataFrame:
    """The raw order change log with its declared schema, every stored row."""
    return read_raw(spark, raw_root, "pedidos")


def bronze_ingest(spark: SparkSession, raw_root: str) -> DataFrame:
    """Stream raw orders into a bronze table and return the table."""
    root = work_dir(spark, "bronze")
    return bronze.bronze_ingest(spark, raw_root, "pedidos", f"{root}/bronze",
                                f"{root}/_checkpoints/bronze")


def bronze_refresh(spark: SparkSession, raw_root: str) -> DataFrame:
    """Refresh all five bronze tables together; rows per table."""
    root = work_dir(spark, "bronze")
    return bronze.bronze_refresh(spark, raw_root, f"{root}/bronze",
                                 f"{root}/_checkpoints/bronze")


def order_changes_stream_merge(spark: SparkSession, raw_root: str) -> DataFrame:
    """Fold the order change stream into a current-orders snapshot, batch by batch."""
    root = work_dir(spark, "merge")
    return changes.order_changes_stream_merge(spark, raw_root, root, f"{root}/_checkpoints/merge")


def streaming_monthly_revenue(spark: SparkSession, raw_root: str) -> DataFrame:
    """Gold monthly revenue maintained from the order change stream."""
    root = work_dir(spark, "revenue")
    return changes.streaming_monthly_revenue(spark, raw_root, root,
                                             f"{root}/_checkpoints/revenue")


def layer_refresh(spark: SparkSession, raw_root: str) -> DataFrame:
    """Refresh raw to gold and return the gold monthly revenue."""
    return refresh.layer_refresh(spark, raw_root, work_dir(spark, "lake"))


def silver_orders(spark: SparkSession, raw_root: str) -> DataFrame:
    """Silver orders from bronze orders, published as silver ``pedidos``."""
    root = work_dir(spark, "lake")
    lake = Lakehouse(spark, root)
    stamped = bronze.bronze_ingest(spark, raw_root, "pedidos", f"{root}/bronze",
                                   f"{root}/_checkpoints/bronze")
    current = lake.replace(refresh.fold_bronze(stamped, "pedidos"), "current", "pedidos")
    return lake.replace(silver.silver_orders(current), "silver", "pedidos")


def monthly_revenue(spark: SparkSession, raw_root: str) -> DataFrame:
    """Gold monthly revenue, published as gold ``faturamento_mensal``."""
    shop = Shop(spark, raw_root)
    kept = shop.current_orders.where("total >= 0")
    return _lakehouse(spark, "gold").replace(gold.monthly_revenue(kept), "gold",
                                             "faturamento_mensal").orderBy("mes")


def recent_months(spark: SparkSession, raw_root: str) -> DataFrame:
    """The latest 24 months of gold monthly revenue, newest first."""
    shop = Shop(spark, raw_root)
    return gold.recent_months(gold.monthly_revenue(shop.current_orders.where("total >= 0")))


def seed_lookups(spark: SparkSession, raw_root: str) -> DataFrame:
    """Load the ten code tables into their own tables when empty; read them back."""
    lake = _lakehouse(spark, "codes")
    return codes.seed_lookups(Shop(spark, raw_root).lookups, lake)


def database_append(spark: SparkSession, raw_root: str) -> DataFrame:
    """Append current orders to an in-process database table in batches of 10."""
    import uuid
    url = f"jdbc:derby:memory:vitrine_{uuid.uuid4().hex[:12]};create=true"
    jdbc.jdbc_append(Shop(spark, raw_root).current_orders, url, "pedidos", batch_size=10)
    return jdbc.jdbc_snapshot(spark, url, "pedidos", key="id")


# Rules and checks ------------------------------------------------------------

def price_orders(spark: SparkSession, raw_root: str) -> DataFrame:
    """Freight, discount and total of each current order."""
    shop = Shop(spark, raw_root)
    return rules.price_orders(shop.current_orders, shop.current_customers)


def delivery_address(spark: SparkSession, raw_root: str) -> DataFrame:
    """Delivery address text of each current order."""
    shop = Shop(spark, raw_root)
    return rules.delivery_address(shop.current_orders, shop.current_customers)


def fulfilment_state(spark: SparkSession, raw_root: str) -> DataFrame:
    """Dispatch, delivery and delivered flag consistent with each order's status."""
    return rules.fulfilment_state(Shop(spark, raw_root).current_orders)


def item_subtotals(spark: SparkSession, raw_root: str) -> DataFrame:
    """Recomputed subtotal of each current order line."""
    return rules.item_subtotals(Shop(spark, raw_root).current_lines)


def reconcile_orders(spark: SparkSession, raw_root: str) -> DataFrame:
    """Orders re-derived from their lines, written as a new orders snapshot."""
    shop = Shop(spark, raw_root)
    reconciled = rules.reconcile_orders(shop.current_orders, shop.current_lines,
                                        shop.current_customers)
    written = _lakehouse(spark, "current").replace(reconciled, "current", "pedidos_reconciliados")
    return written.select("id", "id_produto", "quantidade", "subtotal", "frete",
                          "valor_desconto", "total")


def reconcile_drift(spark: SparkSession, raw_root: str) -> DataFrame:
    """Orders whose stored amounts disagree with reconciliation from their lines."""
    shop = Shop(spark, raw_root)
    return rules.reconcile_drift(shop.current_orders, shop.current_lines, shop.current_customers)


def product_costing(spark: SparkSession, raw_root: str) -> DataFrame:
    """Product names from brand and model, and cost prices."""
    shop = Shop(spark, raw_root)
    return rules.product_costing(shop.current_products, shop.lookups)


def customer_contacts(spark: SparkSession, raw_root: str) -> DataFrame:
    """E-mail stems and whether stored e-mails follow them."""
    return rules.customer_contacts(Shop(spark, raw_root).current_customers)


def check_constraints(spark: SparkSession, raw_root: str) -> DataFrame:
    """Violations of every key, unique, not-null, length and foreign-key rule.

    The current state is written once first: the checks read each table
    several times, and folding the change log once per read would repeat the
    most expensive step.
    """
    shop = Shop(spark, raw_root)
    lake = _lakehouse(spark, "checks")
    t = lake.replace_many({
        ("current", "clientes"): shop.current_customers,
        ("current", "produtos"): shop.current_products,
        ("current", "pedidos"): shop.current_orders,
        ("current", "itenspedido"): current_rows(shop.raw.itenspedido, "itenspedido"),
        ("current", "lookups"): shop.lookups.distinct(),
    })
    return quality.check_constraints(t[("current", "clientes")], t[("current", "produtos")],
                                     t[("current", "pedidos")], t[("current", "itenspedido")],
                                     t[("current", "lookups")])


def replication_audit(spark: SparkSession, raw_root: str, as_of: str = "2026-06-30T00:00:00Z") -> DataFrame:
    """Rows that the lake's copy of the shop database missed or held in an old version at ``as_of``."""
    raw = Shop(spark, raw_root).raw
    found = []
    for table in audit.AUDITED:
        source, replica = audit.replica_as_of(getattr(raw, table), as_of)
        found.append(audit.differences(source, replica).select(F.lit(table).alias("tabela"), "*"))
    return reduce(DataFrame.unionByName, found)


# Customer records --------------------------------------------------------------

def customer_history(spark: SparkSession, raw_root: str) -> DataFrame:
    """Every period of every customer's data, kept up to date from the change stream."""
    root = work_dir(spark, "history")
    return history.customer_history(spark, raw_root, root, f"{root}/_checkpoints/history")


def clean_customers(spark: SparkSession, raw_root: str) -> DataFrame:
    """Standardised customers as silver ``clientes``; unusable values go to ``quarantine.clientes``."""
    checked = reusable(contacts.checked_customers(Shop(spark, raw_root).current_customers))
    return _lakehouse(spark, "clean").replace_many({
        ("silver", "clientes"): contacts.clean_customers(checked),
        ("quarantine", "clientes"): contacts.quarantine(checked)})[("silver", "clientes")]


def campaign_audiences(spark: SparkSession, raw_root: str, **options) -> DataFrame:
    """Addresses that may be written to, published as one mailing list (folder ``lista``) per segment."""
    shop = Shop(spark, raw_root)
    lists = contacts.campaign_audiences(shop.current_customers, shop.codes,
                                        rfv.rfv_table(shop.customers, shop.fact, **options))
    lists = lists.withColumn("lista", contacts.list_number(F.col("segmento_cliente")))
    return _lakehouse(spark, "campaigns").replace(lists, "gold", "campanhas", partition_by=["lista"]).drop("lista")


def sales_forecast(spark: SparkSession, raw_root: str, **options) -> DataFrame:
    """Expected revenue per sales channel and day of the coming month, with a range."""
    return forecast.sales_forecast(open_shop(spark, raw_root).fact, **options)


def segment_migration(spark: SparkSession, raw_root: str, **options) -> DataFrame:
    """Customers that moved from one RFV segment to another between month ends."""
    shop = open_shop(spark, raw_root)
    return migration.segment_migration(shop.customers, shop.fact, **options)


# Generation ------------------------------------------------------------------
# Each generator makes as many new rows as the matching table holds today, so a
# run's work grows with the data; keys continue after the current maxima.

def _count_and_max(df: DataFrame) -> tuple[int, int]:
    row = df.agg(F.count_distinct("id"), F.max("id")).first()
    return row[0], row[1] or 0


def generate_customers(spark: SparkSession, raw_root: str) -> DataFrame:
    """A new cohort of customers, as many as the shop has, with unique e-mail and CPF."""
    shop = Shop(spark, raw_root)
    n, top = _count_and_max(shop.raw.clientes)
    return generate.generate_customers(spark, n, shop.lookups, first_id=top + 1, stored=shop.raw.clientes)


def generate_products(spark: SparkSession, raw_root: str) -> DataFrame:
    """A product catalogue the size of the current one."""
    shop = Shop(spark, raw_root)
    n, top = _count_and_max(shop.raw.produtos)
    return generate.generate_products(spark, n, shop.lookups, first_id=top + 1)


def generate_orders(spark: SparkSession, raw_root: str) -> DataFrame:
    """As many new orders as the shop has, for its current customers and products."""
    shop = Shop(spark, raw_root)
    n, top = _count_and_max(shop.raw.pedidos)
    return generate.generate_orders(spark, n, shop.current_customers, shop.current_products,
                                    shop.lookups, _lakehouse(spark, "generate"), first_id=top + 1)


def generate_order_items(spark: SparkSession, raw_root: str) -> DataFrame:
    """As many new order lines as the shop has, attached to its current orders."""
    shop = Shop(spark, raw_root)
    n, top = _count_and_max(shop.raw.itenspedido)
    return generate.generate_order_items(spark, n, shop.current_orders, shop.current_products,
                                         _lakehouse(spark, "generate"), first_id=top + 1)


def shop_load_run(spark: SparkSession, raw_root: str) -> DataFrame:
    """One loader run on the current state: adds a tenth of each table, reconciles, checks."""
    shop = Shop(spark, raw_root)
    lake = _lakehouse(spark, "shop")
    loaded = lake.replace_many({(load_run.LAYER, name): df.drop("change_seq") for name, df in (
        ("clientes", shop.current_customers), ("produtos", shop.current_products),
        ("pedidos", shop.current_orders), ("itenspedido", shop.current_lines))})
    tenth = {name: max(1, loaded[(load_run.LAYER, name)].count() // 10)
             for name in ("clientes", "pedidos", "itenspedido")}
    return load_run.shop_load_run(spark, lake, shop.lookups,
                                  new_customers=tenth["clientes"], new_products=0,
                                  new_orders=tenth["pedidos"], new_lines=tenth["itenspedido"])
