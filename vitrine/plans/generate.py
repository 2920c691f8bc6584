"""Reproducible test-data generation for the shop, as distributed Spark jobs.

Every random draw is a hash of ``(seed, field name, row key)``, so a table of
any size comes out the same whatever its partitioning, and no driver-side
loop or Python UDF is involved: rows start from ``spark.range`` and every
column is a native expression. Unique columns (e-mail, tax number, SKU) are
derived from the row key so they cannot collide. Foreign keys pick a uniform
row of the parent table by drawing a position and joining it to the parent's
dense numbering.

The generators follow the shop's distributions: customer gender 60/36/4 with
a matching first name, marketing opt-in 70%, shoe sizes weighted per product
gender, prices 97-345 with margins 0.40-0.60, order quantities 1-2, and the
pricing, address and fulfilment rules of ``operators.rules``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.model import MONEY
from vitrine.operators import rules
from vitrine.operators.cdc import distinct_lookups
from vitrine.operators.ids import append_with_ids
from vitrine.plans.silver import code_labels
from vitrine.sources.tables import Lakehouse

_SPAN = 1 << 53

# Invented name and place lists for generated customers (not real people).
MALE_NAMES = ("João", "Pedro", "Lucas", "Gabriel", "Rafael", "Mateus", "Gustavo", "Felipe",
              "Bruno", "Thiago", "André", "Carlos", "Diego", "Eduardo", "Marcelo", "Rodrigo")
FEMALE_NAMES = ("Ana", "Maria", "Juliana", "Camila", "Fernanda", "Beatriz", "Larissa",
                "Mariana", "Patrícia", "Aline", "Letícia", "Bruna", "Carolina", "Débora",
                "Gabriela", "Vitória")
NEUTRAL_NAMES = ("Alex", "Ariel", "Dani", "Darcy", "Jordan", "Juno", "Kim", "Rene")
SURNAMES = ("Silva", "Santos", "Oliveira", "Souza", "Rodrigues", "Ferreira", "Alves",
            "Pereira", "Lima", "Gomes", "Costa", "Ribeiro", "Martins", "Carvalho", "Almeida",
            "Lopes", "Araújo", "Conceição", "Nascimento", "Barbosa")
SURNAME_PARTICLES = ("da", "de", "dos", "do")
EMAIL_PROVIDERS = ("mail", "correio", "caixa", "post")
# Brazilian states with one or two of their cities, and area codes in use.
PLACES = (("SP", "São Paulo"), ("SP", "Campinas"), ("RJ", "Rio de Janeiro"), ("RJ", "Niterói"),
          ("MG", "Belo Horizonte"), ("MG", "Uberlândia"), ("RS", "Porto Alegre"),
          ("PR", "Curitiba"), ("SC", "Florianópolis"), ("BA", "Salvador"), ("PE", "Recife"),
          ("CE", "Fortaleza"), ("GO", "Goiânia"), ("DF", "Brasília"), ("PA", "Belém"),
          ("AM", "Manaus"))
DISTRICTS = ("Centro", "Jardim América", "Vila Nova", "Boa Vista", "Santa Cruz", "São José",
             "Jardim das Flores", "Bela Vista", "Liberdade", "Industrial")
STREET_TYPES = ("Rua", "Avenida", "Travessa", "Alameda")
AREA_CODES = (11, 12, 19, 21, 24, 27, 31, 34, 41, 47, 48, 51, 61, 62, 71, 81, 85, 91, 92)
# Product vocabulary.
MODEL_NAMES = ("Runner", "Flex", "Street", "Court", "Trail", "Wave", "Pulse", "Glide", "Urban",
               "Sprint", "Orbit", "Drift")
MODEL_SUFFIXES = ("", " Pro", " Lite", " Classic", " Max")
COLOURS = ("Preto", "Branco", "Azul", "Vermelho", "Cinza", "Verde", "Rosa", "Bege", "Marrom",
           "Amarelo", "Laranja", "Roxo")
DESCRIPTION_WORDS = ("conforto", "leveza", "amortecimento", "respirável", "resistente",
                     "design", "moderno", "clássico", "solado", "cabedal", "malha", "couro",
                     "sintético", "para", "o", "dia", "a", "treino", "passeio", "estilo")
# Shoe sizes and their relative weights per product gender (1, 2, 3).
SIZES = {
    1: (("37", "38", "39", "40", "41", "42", "43", "44"), (5, 8, 15, 18, 18, 15, 8, 5)),
    2: (("34", "35", "36", "37", "38", "39", "40"), (5, 8, 18, 20, 18, 10, 5)),
    3: (("34", "35", "36", "37", "38", "39", "40", "41", "42", "43", "44"),
        (3, 5, 8, 12, 15, 15, 15, 12, 8, 5, 3)),
}
GENDER_WEIGHTS = ((1, 60), (2, 36), (3, 4))
OPT_IN_WEIGHTS = ((1, 70), (2, 30))
PRICE_RANGE = (97.0, 345.0)
MARGIN_RANGE = (0.40, 0.60)


MODELS = tuple(name + suffix for name in MODEL_NAMES for suffix in MODEL_SUFFIXES)
BRAND_MODELS = 6  # models that each brand has to itself


class Draws:
    """Deterministic pseudo-random column expressions keyed by ``(seed, field, key)``."""

    def __init__(self, seed: int, key: Column):
        self.seed = seed
        self.key = key

    def uniform(self, field: str) -> Column:
        """A double in [0, 1)."""
        h = F.xxhash64(F.lit(self.seed), F.lit(field), self.key)
        return F.pmod(h, F.lit(_SPAN)).cast("double") / F.lit(float(_SPAN))

    def integer(self, field: str, low, high) -> Column:
        """An integer from ``low`` to ``high``, both included (columns or numbers)."""
        return self.whole(field, low, high).cast("int")

    def whole(self, field: str, low, high) -> Column:
        """As ``integer``, for numbers that may exceed 32 bits."""
        lo = low if isinstance(low, Column) else F.lit(low)
        hi = high if isinstance(high, Column) else F.lit(high)
        return (lo + F.floor(self.uniform(field) * (hi - lo + 1))).cast("bigint")

    def digits(self, field: str, count: int) -> Column:
        """A string of ``count`` decimal digits."""
        value = F.pmod(F.xxhash64(F.lit(self.seed), F.lit(field), self.key),
                       F.lit(10 ** count))
        return F.lpad(value.cast("string"), count, "0")

    def choice(self, field: str, values) -> Column:
        """One of ``values`` with equal chance."""
        return F.element_at(F.array(*[F.lit(v) for v in values]),
                            self.integer(field, 1, len(values)))

    def weighted(self, field: str, pairs) -> Column:
        """One value of ``(value, weight)`` pairs with chance proportional to its weight."""
        total = float(sum(w for _, w in pairs))
        u = self.uniform(field)
        expr = None
        running = 0.0
        for value, weight in pairs[:-1]:
            running += weight / total
            expr = (F.when(u < running, F.lit(value)) if expr is None
                    else expr.when(u < running, F.lit(value)))
        last = F.lit(pairs[-1][0])
        return last if expr is None else expr.otherwise(last)

    def amount(self, field: str, low: float, high: float) -> Column:
        """A money amount from ``low`` to ``high``, to the cent."""
        return F.round(F.lit(low) + self.uniform(field) * F.lit(high - low), 2).cast(MONEY)


def _digit(x: Column, position: int) -> Column:
    """Decimal digit of ``x`` counting from the left of a 9-digit number (1-based)."""
    return F.pmod(F.floor(x / F.lit(10 ** (9 - position))), F.lit(10))


def cpf_from_key(key: Column) -> Column:
    """A valid, formatted tax number (``###.###.###-##``) unique per key below 10**9.

    The nine base digits are an invertible affine map of the key modulo 10**9
    (the multiplier is coprime with 10), followed by the two check digits.
    """
    base = F.pmod(F.pmod(key, F.lit(10 ** 9)) * F.lit(387_420_489) + F.lit(123_456_789), F.lit(10 ** 9))
    d = [_digit(base, i) for i in range(1, 10)]
    s1 = sum((d[i] * F.lit(10 - i) for i in range(9)), F.lit(0))
    c1 = F.when(F.pmod(s1, F.lit(11)) < 2, F.lit(0)).otherwise(F.lit(11) - F.pmod(s1, F.lit(11)))
    s2 = sum((d[i] * F.lit(11 - i) for i in range(9)), F.lit(0)) + c1 * F.lit(2)
    c2 = F.when(F.pmod(s2, F.lit(11)) < 2, F.lit(0)).otherwise(F.lit(11) - F.pmod(s2, F.lit(11)))
    digits = F.lpad(base.cast("string"), 9, "0")
    return F.concat(F.substring(digits, 1, 3), F.lit("."), F.substring(digits, 4, 3), F.lit("."),
                    F.substring(digits, 7, 3), F.lit("-"), c1.cast("int").cast("string"),
                    c2.cast("int").cast("string"))


def ean13_from_key(key: Column) -> Column:
    """A 13-digit product code (prefix 789) with its check digit, unique per key below 10**9."""
    body = F.concat(F.lit("789"), F.lpad(F.pmod(key * F.lit(7_777_777) + F.lit(1), F.lit(10 ** 9))
                                         .cast("string"), 9, "0"))
    weighted = sum((F.substring(body, i + 1, 1).cast("int") * F.lit(1 if i % 2 == 0 else 3)
                    for i in range(12)), F.lit(0))
    check = F.pmod(F.lit(10) - F.pmod(weighted, F.lit(10)), F.lit(10))
    return F.concat(body, check.cast("string"))


def _code_counts(lookups: DataFrame) -> dict[str, int]:
    """Number of codes per code table (a handful of rows reach the driver)."""
    return {r["lookup"]: r["n"] for r in
            distinct_lookups(lookups).groupBy("lookup").agg(F.count(F.lit(1)).alias("n")).collect()}


def free_tax_numbers(customers: DataFrame, stored: DataFrame, step: int) -> DataFrame:
    """``customers`` with another tax number for those whose number a ``stored`` customer has.

    New numbers come from keys ``step`` further on, which no other new customer
    uses while ids and steps stay below 10**9; whoever meets a stored number
    again moves on again.
    """
    taken = stored.select(F.regexp_replace("cpf", "[^0-9]", "").alias("_number")).distinct()
    number = F.regexp_replace("cpf", "[^0-9]", "")
    turn = 1
    while not (clashes := customers.join(taken, number == F.col("_number"), "left_semi")).isEmpty():
        moved = clashes.withColumn("cpf", cpf_from_key(F.col("id") + F.lit(turn * step)))
        customers = customers.join(taken, number == F.col("_number"), "left_anti").unionByName(moved)
        turn += 1
    return customers


def generate_customers(spark: SparkSession, n: int, lookups: DataFrame, seed: int = 42,
                       as_of: str | dt.date = "2026-06-30", first_id: int = 1,
                       partitions: int | None = None, stored: DataFrame | None = None) -> DataFrame:
    """``n`` customers with ids from ``first_id``, in the shop's source schema.

    None gets a tax number that a customer of ``stored`` has.
    """
    counts = _code_counts(lookups)
    rows = spark.range(first_id, first_id + n, numPartitions=partitions)
    r = Draws(seed, F.col("id"))
    gender = r.weighted("gender", GENDER_WEIGHTS)
    first = (F.when(gender == 1, r.choice("male", MALE_NAMES))
             .when(gender == 2, r.choice("female", FEMALE_NAMES))
             .otherwise(r.choice("neutral", NEUTRAL_NAMES)))
    particle = F.when(r.uniform("has_particle") < 0.3,
                      F.concat(r.choice("particle", SURNAME_PARTICLES), F.lit(" ")))
    surname = F.concat(F.coalesce(particle, F.lit("")), r.choice("surname", SURNAMES))
    state = r.choice("state", sorted({s for s, _ in PLACES}))
    city = F.coalesce(*[F.when(state == s, r.choice("city", [c for x, c in PLACES if x == s]))
                        for s in sorted({s for s, _ in PLACES})])
    as_of_d = F.lit(as_of).cast("date") if isinstance(as_of, str) else F.lit(as_of)
    out = rows.select(
        F.col("id"), first.alias("nome"), surname.alias("sobrenome"),
        gender.cast("int").alias("id_genero"),
        r.integer("marital", 1, counts.get("estadocivil", 1)).alias("id_estadocivil"),
        cpf_from_key(F.col("id")).alias("cpf"),
        F.concat(F.lit("55 ("), r.choice("ddd", AREA_CODES).cast("string"), F.lit(") 9 "),
                 r.digits("phone_a", 4), F.lit("-"), r.digits("phone_b", 4)).alias("telefone"),
        F.concat_ws(" ", r.choice("street_type", STREET_TYPES), r.choice("street", SURNAMES),
                    r.integer("number", 1, 3000).cast("string")).alias("endereco"),
        r.choice("district", DISTRICTS).alias("bairro"),
        city.alias("cidade"),
        state.alias("estado"),
        F.concat(r.digits("cep_a", 5), F.lit("-"), r.digits("cep_b", 3)).alias("cep"),
        F.date_sub(as_of_d, r.integer("signup", 0, 730)).alias("data_cadastro"),
        r.weighted("opt_in", OPT_IN_WEIGHTS).cast("int").alias("id_emailmarketing"))
    # The four digits and the numbered domain together encode the id, so e-mails are unique.
    email = F.concat(rules.email_stem(F.col("nome"), F.col("sobrenome")),
                     F.lpad(F.pmod(F.col("id"), F.lit(10_000)).cast("string"), 4, "0"),
                     F.lit("@"), Draws(seed, F.col("id")).choice("provider", EMAIL_PROVIDERS),
                     F.floor(F.col("id") / F.lit(10_000)).cast("string"), F.lit(".com.br"))
    out = out.select("id", "nome", "sobrenome", "id_genero", "id_estadocivil",
                     email.alias("email"), "cpf", "telefone", "endereco", "bairro", "cidade",
                     "estado", "cep", "data_cadastro", "id_emailmarketing")
    return out if stored is None else free_tax_numbers(out, stored, n)


def generate_products(spark: SparkSession, n: int, lookups: DataFrame, seed: int = 42,
                      first_id: int = 1, partitions: int | None = None) -> DataFrame:
    """``n`` products with ids from ``first_id``, in the shop's source schema.

    Each brand has models of its own; a product is one of its brand's.
    """
    counts = _code_counts(lookups)
    rows = spark.range(first_id, first_id + n, numPartitions=partitions)
    r = Draws(seed, F.col("id"))
    gender = r.weighted("gender", GENDER_WEIGHTS)
    size = F.when(gender == 1, r.weighted("size_m", list(zip(*SIZES[1])))) \
        .when(gender == 2, r.weighted("size_f", list(zip(*SIZES[2])))) \
        .otherwise(r.weighted("size_u", list(zip(*SIZES[3]))))
    words = F.concat_ws(" ", *[r.choice(f"word{i}", DESCRIPTION_WORDS) for i in range(12)])
    brand = r.integer("brand", 1, counts.get("marcas", 1))
    model = (brand - 1) * BRAND_MODELS + r.integer("model", 0, BRAND_MODELS - 1)
    base = rows.select(
        "id", ean13_from_key(F.col("id")).alias("sku"),
        F.substring(F.concat(F.upper(F.substring(words, 1, 1)), F.substring(words, 2, 400),
                             F.lit(".")), 1, 200).alias("descricao"),
        r.amount("price", *PRICE_RANGE).alias("preco"),
        F.round(F.lit(MARGIN_RANGE[0]) + r.uniform("margin")
                * F.lit(MARGIN_RANGE[1] - MARGIN_RANGE[0]), 2).alias("margem"),
        size.alias("tamanho"),
        r.integer("stock", 0, 100).alias("estoque"),
        r.integer("category", 1, counts.get("categorias", 1)).alias("id_categoria"),
        brand.alias("id_marca"),
        F.element_at(F.array(*map(F.lit, MODELS)), F.pmod(model, F.lit(len(MODELS))) + 1).alias("modelo"),
        gender.cast("int").alias("id_genero"),
        r.choice("colour", COLOURS).alias("cor"))
    brands = code_labels(lookups, "marcas", "_marca", "id_marca")
    return (base.join(brands, "id_marca", "left")
            .select("id", "sku", rules.product_name(F.col("_marca"), F.col("modelo")).alias("nome"),
                    "descricao", "preco",
                    rules.cost_price(F.col("preco"), F.col("margem")).alias("preco_custo"),
                    "margem", "tamanho", "estoque", "id_categoria", "id_marca", "modelo",
                    "id_genero", "cor"))


def dense_positions(df: DataFrame, key: str, lake: Lakehouse) -> DataFrame:
    """``df`` with ``_pos`` = 1..count in ``key`` order, without a single-task window."""
    empty = df.sparkSession.createDataFrame([], "_pos bigint")
    return append_with_ids(empty, df, key, lake, key="_pos")


def generate_orders(spark: SparkSession, n: int, customers: DataFrame, products: DataFrame,
                    lookups: DataFrame, lake: Lakehouse, seed: int = 42,
                    as_of: str | dt.date = "2026-06-30", first_id: int = 1,
                    partitions: int | None = None) -> DataFrame:
    """``n`` orders for existing customers and products, priced and fulfilled by the rules.

    Customer, product, channel, payment method and status are uniform; the
    order date falls in the year before ``as_of``; dispatch comes 0-2 days
    after the order and delivery 0-5 days after dispatch.
    """
    counts = _code_counts(lookups)
    cust = dense_positions(customers.select("id", "endereco", "bairro", "cidade", "estado"),
                           "id", lake)
    prod = dense_positions(products.select("id"), "id", lake)
    n_cust, n_prod = cust.count(), prod.count()
    rows = spark.range(first_id, first_id + n, numPartitions=partitions)
    r = Draws(seed, F.col("id"))
    as_of_d = F.lit(as_of).cast("date") if isinstance(as_of, str) else F.lit(as_of)
    ordered = F.date_sub(as_of_d, r.integer("date", 0, 364))
    shipped = F.date_add(ordered, r.integer("ship", 0, 2))
    status = r.integer("status", 1, counts.get("status", 5))
    drafted = rows.select(
        "id",
        r.whole("customer", 1, n_cust).alias("_cpos"),
        r.whole("product", 1, n_prod).alias("_ppos"),
        r.integer("qty", 1, 2).alias("quantidade"),
        r.amount("subtotal", *PRICE_RANGE).alias("subtotal"),
        ordered.alias("data_pedido"),
        r.integer("channel", 1, counts.get("canalvenda", 5)).alias("id_canalvenda"),
        r.integer("payment", 1, counts.get("formapagamento", 4)).alias("id_forma_pagamento"),
        status.alias("id_status"),
        shipped.alias("data_envio"),
        F.date_add(shipped, r.integer("deliver", 0, 5)).alias("data_entrega"))
    with_parents = (drafted
                    .join(cust.select(F.col("_pos").alias("_cpos"), F.col("id").alias("id_cliente"),
                                      "endereco", "bairro", "cidade", "estado"), "_cpos")
                    .join(prod.select(F.col("_pos").alias("_ppos"),
                                      F.col("id").alias("id_produto")), "_ppos"))
    frete = rules.freight(F.col("estado"))
    desconto = rules.discount(F.col("subtotal"))
    address = F.coalesce(F.concat(F.col("endereco"), F.lit(", "), F.col("bairro"), F.lit(" - "),
                                  F.col("cidade"), F.lit(" - "), F.col("estado")),
                         F.lit("Retirada na loja"))
    priced = with_parents.select(
        "id", "id_cliente", "id_produto", "quantidade", "subtotal", "data_pedido",
        "id_canalvenda", frete.alias("frete"), desconto.alias("valor_desconto"),
        rules.order_total(F.col("subtotal"), frete, desconto).alias("total"),
        "id_forma_pagamento", "id_status", address.alias("endereco_entrega"),
        "data_envio", "data_entrega")
    return priced.select(
        "id", "id_cliente", "id_produto", "quantidade", "subtotal", "data_pedido",
        "id_canalvenda", "frete", "valor_desconto", "total", "id_forma_pagamento", "id_status",
        "endereco_entrega", *rules.fulfilment_columns(F.col("id_status"), F.col("data_envio"),
                                                      F.col("data_entrega")))


def generate_order_items(spark: SparkSession, n: int, orders: DataFrame, products: DataFrame,
                         lake: Lakehouse, seed: int = 42, first_id: int = 1,
                         partitions: int | None = None) -> DataFrame:
    """``n`` order lines, each attached to a uniform existing order (zero or more per order)."""
    ords = dense_positions(orders.select("id"), "id", lake)
    prod = dense_positions(products.select("id"), "id", lake)
    n_ord, n_prod = ords.count(), prod.count()
    rows = spark.range(first_id, first_id + n, numPartitions=partitions)
    r = Draws(seed, F.col("id"))
    drafted = rows.select(
        "id",
        r.whole("order", 1, n_ord).alias("_opos"),
        r.whole("product", 1, n_prod).alias("_ppos"),
        r.integer("qty", 1, 2).alias("quantidade"),
        r.amount("unit_price", *PRICE_RANGE).alias("preco_unitario"))
    return (drafted
            .join(ords.select(F.col("_pos").alias("_opos"), F.col("id").alias("id_pedido")), "_opos")
            .join(prod.select(F.col("_pos").alias("_ppos"), F.col("id").alias("id_produto")),
                  "_ppos")
            .select("id", "id_pedido", "id_produto", "quantidade", "preco_unitario",
                    rules.line_subtotal(F.col("quantidade"), F.col("preco_unitario"))
                    .alias("subtotal")))
