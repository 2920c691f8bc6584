"""RFV segmentation by hand-worked cases."""

import datetime as dt
from decimal import Decimal


def _customers(spark, ids, signup=dt.date(2025, 1, 1)):
    return spark.createDataFrame(
        [(i, f"Cliente {i}", f"c{i}@example.com", "Cidade", "SP", "Outro", signup) for i in ids],
        "id_cliente bigint, nome_completo string, email string, cidade string, estado string, "
        "genero string, data_cadastro date")


def _fact(spark, rows):
    return spark.createDataFrame(
        [(k, c, 1, d, 1, Decimal("0.00"), Decimal(t), None, None, "Não Entregue", None, None)
         for k, (c, d, t) in enumerate(rows, start=1)],
        "id_pedido bigint, id_cliente bigint, id_produto bigint, data_pedido date, quantidade int, "
        "frete decimal(18,2), total_pedido decimal(18,2), canal_venda string, status_pedido string, "
        "status_entrega string, data_entrega date, dias_em_transporte int")


def test_page_shows_what_the_single_queries_give(spark, small_root):
    import json
    from vitrine import jobs
    about = lambda text: round(float(text), 6)
    shown = {}
    for row in jobs.rfv_dashboard(spark, small_root).collect():
        shown.setdefault(row.view, []).append(json.loads(row.payload, parse_float=about))
    for view, job in (("summary", jobs.rfv_segment_summary), ("overview", jobs.rfv_overview), ("scores", jobs.rfv_segment_scores),
                      ("list", jobs.rfv_customer_list), ("bands", jobs.rfv_score_bands), ("sample", jobs.rfv_sample)):
        alone = [json.loads(x, parse_float=about) for x in job(spark, small_root).toJSON().collect()]
        named = [{k: v for k, v in row.items() if v is not None} for row in shown[view]]
        assert sorted(map(str, named)) == sorted(map(str, alone))
