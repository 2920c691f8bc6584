"""The shop's source model: raw table schemas, code tables and column rules.

The raw layer is a change-data-capture copy of the shop's order database.
Every table but ``lookups`` carries the full row image plus three change
columns (``change_op``, ``change_seq``, ``replicated_at``); the current state
of a row is its version with the largest ``change_seq``.
"""

from __future__ import annotations

from pyspark.sql import types as T

CHANGE_COLUMNS = ("change_op", "change_seq", "replicated_at")


_TYPES = {"bigint": T.LongType(), "int": T.IntegerType(), "string": T.StringType(),
          "double": T.DoubleType(), "date": T.DateType(), "timestamp": T.TimestampType()}


def _schema(spec: str) -> T.StructType:
    """A schema from ``"name type, name type, ..."`` (nullable columns)."""
    fields = []
    for item in spec.split(","):
        name, kind = item.split()
        fields.append(T.StructField(name, _TYPES[kind], True))
    return T.StructType(fields)


# Declared raw schemas, in stored column order.
RAW_SCHEMAS: dict[str, T.StructType] = {
    "lookups": _schema(
        "lookup string, id int, nome string, replicated_at timestamp"),
    "clientes": _schema(
        "id bigint, nome string, sobrenome string, id_genero int, id_estadocivil int, "
        "email string, cpf string, telefone string, endereco string, bairro string, "
        "cidade string, estado string, cep string, data_cadastro date, "
        "id_emailmarketing int, change_op string, change_seq bigint, "
        "replicated_at timestamp"),
    "produtos": _schema(
        "id bigint, sku string, nome string, descricao string, preco double, "
        "preco_custo double, margem double, tamanho string, estoque int, "
        "id_categoria int, id_marca int, modelo string, id_genero int, cor string, "
        "change_op string, change_seq bigint, replicated_at timestamp"),
    "pedidos": _schema(
        "id bigint, id_cliente bigint, id_produto bigint, quantidade int, "
        "subtotal double, data_pedido date, id_canalvenda int, frete double, "
        "valor_desconto double, total double, id_forma_pagamento int, id_status int, "
        "endereco_entrega string, data_envio date, data_entrega date, id_entregue int, "
        "change_op string, change_seq bigint, replicated_at timestamp"),
    "itenspedido": _schema(
        "id bigint, id_pedido bigint, id_produto bigint, quantidade int, "
        "preco_unitario double, subtotal double, change_op string, change_seq bigint, "
        "replicated_at timestamp"),
}

RAW_TABLES = tuple(RAW_SCHEMAS)

# Money is stored as binary floats at whole cents; the model works in cents.
MONEY = T.DecimalType(18, 2)
MONEY_COLUMNS: dict[str, tuple[str, ...]] = {
    "clientes": (),
    "produtos": ("preco", "preco_custo"),
    "pedidos": ("subtotal", "frete", "valor_desconto", "total"),
    "itenspedido": ("preco_unitario", "subtotal"),
}

# The ten code tables. Their (id, nome) rows come from the ``lookups`` table;
# ids are 1-based list positions.
CODE_TABLES = ("status", "formapagamento", "canalvenda", "generocliente",
               "generoproduto", "categorias", "marcas", "estadocivil",
               "emailmarketing", "entregue")

# Status ids the fulfilment rules refer to.
STATUS_SHIPPED = 3
STATUS_DELIVERED = 4
ENTREGUE_YES = 1
ENTREGUE_NO = 2

# Columns that may hold NULL in the source model (all others are NOT NULL).
NULLABLE: dict[str, frozenset[str]] = {
    "lookups": frozenset(),
    "clientes": frozenset({"telefone", "endereco", "bairro", "cidade", "estado", "cep"}),
    "produtos": frozenset({"descricao", "tamanho", "modelo", "cor"}),
    "pedidos": frozenset({"data_envio", "data_entrega"}),
    "itenspedido": frozenset(),
}

# Unique columns besides the primary key.
UNIQUE: dict[str, tuple[tuple[str, ...], ...]] = {
    "clientes": (("email",), ("cpf",)),
    "produtos": (("sku",),),
    "lookups": (("lookup", "nome"),),
}

# Maximum text lengths, in characters.
MAX_LENGTH: dict[str, dict[str, int]] = {
    "clientes": {"nome": 255, "sobrenome": 255, "email": 255, "endereco": 255,
                 "bairro": 255, "cidade": 255, "cpf": 14, "telefone": 25,
                 "estado": 50, "cep": 10},
    "produtos": {"sku": 50, "nome": 255, "descricao": 255, "tamanho": 20,
                 "modelo": 50, "cor": 20},
    "pedidos": {"endereco_entrega": 500},
}

# Foreign keys: (table, column) -> referenced entity table or code table.
FOREIGN_KEYS: dict[tuple[str, str], str] = {
    ("clientes", "id_genero"): "generocliente",
    ("clientes", "id_estadocivil"): "estadocivil",
    ("clientes", "id_emailmarketing"): "emailmarketing",
    ("produtos", "id_categoria"): "categorias",
    ("produtos", "id_marca"): "marcas",
    ("produtos", "id_genero"): "generoproduto",
    ("pedidos", "id_cliente"): "clientes",
    ("pedidos", "id_produto"): "produtos",
    ("pedidos", "id_canalvenda"): "canalvenda",
    ("pedidos", "id_forma_pagamento"): "formapagamento",
    ("pedidos", "id_status"): "status",
    ("pedidos", "id_entregue"): "entregue",
    ("itenspedido", "id_pedido"): "pedidos",
    ("itenspedido", "id_produto"): "produtos",
}
