"""Customer master: accounts of one person merged, with the person's orders.

Two accounts belong together when they share an e-mail address or a tax number.
Such links chain: an account may share its e-mail with one account and its tax
number with another. Persons are therefore the connected components of the
graph of accounts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.operators.graphs import connected_components
from vitrine.plans.gold import REVENUE


def account_links(customers: DataFrame) -> DataFrame:
    """Links ``(a, b)`` from each account to the smallest one with the same e-mail or tax number.

    E-mails are compared in lower case without surrounding spaces, tax numbers
    by their digits; blank ones link nobody. An address that very many accounts
    share gives one link an account, not one a pair.
    """
    contacts = customers.select("id", F.inline(F.array(
        F.struct(F.lit("email").alias("kind"), F.lower(F.trim("email")).alias("contact")),
        F.struct(F.lit("cpf").alias("kind"), F.regexp_replace("cpf", "[^0-9]", "").alias("contact")))))
    contacts = contacts.where("contact <> ''")
    shared = (contacts.groupBy("kind", "contact").agg(F.min("id").alias("a"), F.max("id").alias("last"))
              .where("a < last").drop("last"))
    return contacts.join(shared, ["kind", "contact"]).where("id <> a").select("a", F.col("id").alias("b"))


def person_ids(customers: DataFrame) -> DataFrame:
    """``(id_cliente, id_pessoa)`` for every current customer; a person's id is its smallest account id."""
    persons = connected_components(account_links(customers))
    return (customers.select(F.col("id").alias("id_cliente"))
            .join(persons.withColumnRenamed("node", "id_cliente"), "id_cliente", "left")
            .select("id_cliente", F.coalesce("root", "id_cliente").alias("id_pessoa")))


def customer_master(customers: DataFrame, fact: DataFrame, persons: DataFrame) -> DataFrame:
    """One row per person: account ids, newest name and e-mail, orders, revenue and last order date.

    ``persons`` maps every customer of ``customers`` (current state) to a
    person, see ``person_ids``. Name and e-mail are those of the account
    changed last. Persons without orders have 0 orders and revenue and no date.
    """
    orders = (fact.groupBy("id_cliente")
              .agg(F.count("*").alias("pedidos"), F.sum("total_pedido").alias("receita"),
                   F.max("data_pedido").alias("ultima")))
    accounts = customers.select(
        F.col("id").alias("id_cliente"), "change_seq", "email",
        F.concat("nome", F.lit(" "), "sobrenome").alias("nome_completo"))
    # The largest change_seq wins; of equal ones, the smallest id.
    newest = F.max_by(F.struct("nome_completo", "email"), F.struct("change_seq", -F.col("id_cliente")))
    return (accounts.join(persons, "id_cliente").join(orders, "id_cliente", "left")
            .groupBy("id_pessoa")
            .agg(F.sort_array(F.collect_list("id_cliente")).alias("ids"), newest.alias("newest"),
                 F.coalesce(F.sum("pedidos"), F.lit(0)).alias("total_pedidos"),
                 F.coalesce(F.sum("receita"), F.lit(0)).cast(REVENUE).alias("receita_total"),
                 F.max("ultima").alias("ultima_compra"))
            .select("id_pessoa", "ids", "newest.nome_completo", "newest.email",
                    "total_pedidos", "receita_total", "ultima_compra"))
