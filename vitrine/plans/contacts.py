"""Clean customer records, and the mailing lists made from them.

Customers type their data in many spellings. ``clean_customers`` brings each
field into one form and sets aside what cannot be used, so that reports by state
and mailings by address see one spelling. ``campaign_audiences`` joins the clean
addresses with the customer segments.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.plans.rfv import SEGMENTS
from vitrine.plans.silver import YES_LABEL, code_labels

# Codes of Brazil's 26 states and its federal district.
STATES = ("AC", "AL", "AM", "AP", "BA", "CE", "DF", "ES", "GO", "MA", "MG", "MS", "MT", "PA", "PB", "PE", "PI", "PR",
          "RJ", "RN", "RO", "RR", "RS", "SC", "SE", "SP", "TO")

# Digits of each number and how they are written.
NUMBERS = {
    "cpf": (r"^(\d{3})(\d{3})(\d{3})(\d{2})$", "$1.$2.$3-$4"),
    "telefone": (r"^(55)(\d{2})(9)(\d{4})(\d{4})$", "$1 ($2) $3 $4-$5"),
    "cep": (r"^(\d{5})(\d{3})$", "$1-$2"),
}
PLAIN = ("nome", "sobrenome", "endereco", "bairro", "cidade")
CHECKED = ("cep", "cpf", "email", "estado", "telefone")
COLUMNS = ("nome", "sobrenome", "email", "cpf", "telefone", "endereco", "bairro", "cidade", "estado", "cep")


def tidy(text: Column) -> Column:
    """``text`` without outer white space and with single spaces inside; NULL if nothing is left."""
    return F.nullif(F.trim(F.regexp_replace(text, r"\p{IsWhite_Space}+", " ")), F.lit(""))


def _usable(name: str) -> Column:
    """The clean value of a checked column, NULL if it is not valid."""
    text = tidy(F.col(name))
    if name == "email":
        return F.when(text.rlike("^[^@ ]+@[^@ ]+$"), F.lower(text))
    if name == "estado":
        return F.when(F.upper(text).isin(*STATES), F.upper(text))
    form, written = NUMBERS[name]
    digits = F.regexp_replace(text, "[^0-9]", "")
    return F.when(digits.rlike(form), F.regexp_replace(digits, form, written))


def checked_customers(customers: DataFrame) -> DataFrame:
    """Clean records of current customers with ``rejeitados``, the ``(coluna, valor)`` of each unusable value.

    Blank values are not rejected, they only become NULL. Values in
    ``rejeitados`` are as stored.
    """
    clean = customers.select("id", *[(tidy(F.col(c)) if c in PLAIN else _usable(c)).alias(c) for c in COLUMNS],
                             F.array(*[F.struct(F.lit(c).alias("coluna"), F.col(c).alias("valor"),
                                                (tidy(F.col(c)).isNotNull() & _usable(c).isNull()).alias("ruim"))
                                       for c in CHECKED]).alias("_all"))
    bad = F.transform(F.filter("_all", lambda x: x.ruim), lambda x: F.struct(x.coluna.alias("coluna"), x.valor.alias("valor")))
    return clean.withColumn("rejeitados", bad).drop("_all")


def clean_customers(checked: DataFrame) -> DataFrame:
    """Clean records with ``invalidos``, the names of the columns whose value was unusable, ascending."""
    return checked.withColumn("invalidos", F.col("rejeitados.coluna")).drop("rejeitados")


def quarantine(checked: DataFrame) -> DataFrame:
    """One row ``(id_cliente, coluna, valor)`` for each unusable value."""
    return checked.select(F.col("id").alias("id_cliente"), F.inline("rejeitados"))


def campaign_audiences(customers: DataFrame, lookups, rfv: DataFrame) -> DataFrame:
    """One row per address that may be written to, with its best customer's segment and action.

    ``customers`` is the current state and ``rfv`` the segmentation of all of
    them. Accounts share an address if their clean e-mails agree; each of them
    must have agreed to mailings. The account that spent most speaks for the
    address, of equal ones that with the smallest id.
    """
    agreed = code_labels(lookups, "emailmarketing", "aceita", "id_emailmarketing")
    accounts = (customers.select(F.col("id").alias("id_cliente"), _usable("email").alias("email"), "id_emailmarketing")
                .where("email is not null").join(agreed, "id_emailmarketing", "left")
                .select("id_cliente", "email", F.coalesce(F.col("aceita") == YES_LABEL, F.lit(False)).alias("aceita")))
    shown = ("id_cliente", "nome_completo", "segmento_cliente", "recomendacao_acao")
    best = F.max_by(F.struct(*shown), F.struct("valor_total_gasto", -F.col("id_cliente")))
    return (accounts.join(rfv.select(*shown, "valor_total_gasto"), "id_cliente")
            .groupBy("email").agg(F.bool_and("aceita").alias("aceita"), best.alias("best"))
            .where("aceita").select("email", "best.*"))


def list_number(segment: Column) -> Column:
    """Number of a segment's mailing list: its place among the segment rules, from 1."""
    return F.array_position(F.array(*[F.lit(name) for name, _ in SEGMENTS]), segment).cast("int")


CLEAN_CUSTOMERS_SQL = r"""
WITH latest AS (
  SELECT * FROM clientes QUALIFY row_number() OVER (PARTITION BY id ORDER BY change_seq DESC) = 1),
tidy AS (
  SELECT id, nullif(trim(regexp_replace(
      COLUMNS('^(nome|sobrenome|email|cpf|telefone|endereco|bairro|cidade|estado|cep)$'),
      '[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')), '')
  FROM latest),
digits AS (
  SELECT *, regexp_replace(cpf, '[^0-9]', '', 'g') AS d, regexp_replace(telefone, '[^0-9]', '', 'g') AS t,
         regexp_replace(cep, '[^0-9]', '', 'g') AS z,
         len(string_split(email, '@')) = 2 AND email NOT LIKE '@%' AND email NOT LIKE '%@' AND email NOT LIKE '% %' AS mail,
         upper(estado) IN ('AC', 'AL', 'AM', 'AP', 'BA', 'CE', 'DF', 'ES', 'GO', 'MA', 'MG', 'MS', 'MT', 'PA', 'PB', 'PE',
                           'PI', 'PR', 'RJ', 'RN', 'RO', 'RR', 'RS', 'SC', 'SE', 'SP', 'TO') AS uf
  FROM tidy)
SELECT id, nome, sobrenome, CASE WHEN mail THEN lower(email) END AS email,
  CASE WHEN len(d) = 11 THEN d[1:3] || '.' || d[4:6] || '.' || d[7:9] || '-' || d[10:11] END AS cpf,
  CASE WHEN len(t) = 13 AND t LIKE '55__9%' THEN '55 (' || t[3:4] || ') 9 ' || t[6:9] || '-' || t[10:13] END AS telefone,
  endereco, bairro, cidade, CASE WHEN uf THEN upper(estado) END AS estado,
  CASE WHEN len(z) = 8 THEN z[1:5] || '-' || z[6:8] END AS cep,
  [x FOR x IN [CASE WHEN len(z) <> 8 THEN 'cep' END, CASE WHEN len(d) <> 11 THEN 'cpf' END,
               CASE WHEN NOT mail THEN 'email' END, CASE WHEN NOT uf THEN 'estado' END,
               CASE WHEN NOT (len(t) = 13 AND t LIKE '55__9%') THEN 'telefone' END] IF x IS NOT NULL] AS invalidos
FROM digits
"""
