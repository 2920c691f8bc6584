"""Generated data: reproducible under any partitioning, unique keys, passes the checks."""

import re

from pyspark.sql import functions as F

from vitrine.operators import quality
from vitrine.operators.cdc import distinct_lookups
from vitrine.plans import generate
from vitrine.shop import Shop
from vitrine.sources.tables import Lakehouse


def _cpf_ok(cpf):
    digits = [int(c) for c in re.sub(r"\D", "", cpf)]
    s1 = sum(d * w for d, w in zip(digits[:9], range(10, 1, -1)))
    c1 = 0 if s1 % 11 < 2 else 11 - s1 % 11
    s2 = sum(d * w for d, w in zip(digits[:10], range(11, 1, -1)))
    c2 = 0 if s2 % 11 < 2 else 11 - s2 % 11
    return digits[9] == c1 and digits[10] == c2


def _ean_ok(sku):
    d = [int(c) for c in sku]
    return (sum(x * (1 if i % 2 == 0 else 3) for i, x in enumerate(d[:12])) + d[12]) % 10 == 0


def test_customers_reproducible_unique_and_well_formed(spark, small_root):
    lookups = Shop(spark, small_root).lookups
    a = generate.generate_customers(spark, 3000, lookups, seed=7, partitions=3)
    b = generate.generate_customers(spark, 3000, lookups, seed=7, partitions=11)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    rows = a.collect()
    assert len({r.email for r in rows}) == 3000 and len({r.cpf for r in rows}) == 3000
    assert all(_cpf_ok(r.cpf) for r in rows)
    assert all(re.fullmatch(r"55 \(\d\d\) 9 \d{4}-\d{4}", r.telefone) for r in rows)
    assert all(re.fullmatch(r"\d{5}-\d{3}", r.cep) for r in rows)
    share = sum(r.id_genero == 1 for r in rows) / len(rows)
    assert 0.55 < share < 0.65
    opt_in = sum(r.id_emailmarketing == 1 for r in rows) / len(rows)
    assert 0.65 < opt_in < 0.75


def test_products_and_checks(spark, small_root, tmp_path):
    shop = Shop(spark, small_root)
    lake = Lakehouse(spark, str(tmp_path))
    customers = generate.generate_customers(spark, 500, shop.lookups, seed=3)
    products = generate.generate_products(spark, 200, shop.lookups, seed=3)
    skus = [r.sku for r in products.collect()]
    assert len(set(skus)) == 200 and all(len(s) == 13 and _ean_ok(s) for s in skus)
    assert products.where((F.col("preco") < 97) | (F.col("preco") > 345)).count() == 0
    orders = lake.replace(generate.generate_orders(spark, 2000, customers, products, shop.lookups,
                                                   lake, seed=3), "t", "orders")
    lines = generate.generate_order_items(spark, 2000, orders, products, lake, seed=3)
    report = quality.check_constraints(customers, products, orders, lines,
                                       distinct_lookups(shop.lookups))
    bad = report.where(F.col("violations") > 0).collect()
    assert bad == []
    # Fulfilment and pricing rules hold on generated orders.
    assert orders.where((F.col("id_status") != 4) & F.col("data_entrega").isNotNull()).count() == 0
    assert orders.where(F.col("total") != F.col("subtotal") + F.col("frete")
                        - F.col("valor_desconto")).count() == 0
    per_order = lines.groupBy("id_pedido").count()
    assert per_order.count() < 2000


def test_draws_reach_past_32_bits(spark):
    most = 5_000_000_000
    drawn = spark.range(2000).select(generate.Draws(1, F.col("id")).whole("x", 1, most).alias("x"))
    assert 2**31 < drawn.agg(F.max("x")).first()[0] <= most


def test_states_are_drawn_evenly(spark, small_root):
    rows = generate.generate_customers(spark, 6000, Shop(spark, small_root).lookups, seed=3)
    counts = [r["count"] for r in rows.groupBy("estado").count().collect()]
    assert max(counts) < 1.3 * min(counts)
    pairs = {(r.estado, r.cidade) for r in rows.select("estado", "cidade").distinct().collect()}
    assert pairs == set(generate.PLACES)


def test_each_brand_has_its_own_models(spark, small_root):
    rows = generate.generate_products(spark, 3000, Shop(spark, small_root).lookups).select("id_marca", "modelo").distinct().collect()
    assert len({r.modelo for r in rows}) == len(rows) == 10 * generate.BRAND_MODELS


def test_tax_numbers_avoid_stored_customers(spark, small_root):
    lookups = Shop(spark, small_root).lookups
    plain = generate.generate_customers(spark, 50, lookups, first_id=1)
    # Stored customers hold the numbers of the first draw and some of the second.
    stored = plain.unionByName(generate.generate_customers(spark, 20, lookups, first_id=51))
    fresh = generate.generate_customers(spark, 50, lookups, first_id=1, stored=stored.select("cpf")).collect()
    assert not {r.cpf for r in fresh} & {r.cpf for r in stored.collect()}
    assert len({r.cpf for r in fresh}) == 50 and all(_cpf_ok(r.cpf) for r in fresh)
