"""Order files arrive in any order, twice or corrected; the stored table holds each batch's newest version."""

from __future__ import annotations

from veritab.streaming.order_files import ingest_order_files

HEADER = "order_id,customer_name,country,product,price,quantity,order_date\n"


def _deliver(folder, name, *lines):
    folder.mkdir(exist_ok=True)
    (folder / name).write_text(HEADER + "".join(x + "\n" for x in lines), encoding="utf-8")


def test_corrections_replace_whole_batches(spark, tmp_path):
    # Made-up orders.
    inbox, table, checkpoint = tmp_path / "inbox-7-v9", str(tmp_path / "table"), str(tmp_path / "checkpoint")
    _deliver(inbox, "orders-1-v1.csv", '1," Ann",uk,"Cup, large","1,200",3.0,2024-01-01', '1," Ann",uk,"Cup, large","1,200",3.0,2024-01-01', "2,,uk,Cup,1,1,NA")
    _deliver(inbox, "orders-2-v2.csv")
    _deliver(inbox, "orders-3-v1.csv", "5,Bo,FR,NA,x,,")
    first = ingest_order_files(spark, str(inbox), table, checkpoint, 1)
    assert sorted(map(tuple, first.collect())) == [(1, 1, 1, "Ann", "Uk", "Cup, large", 1200.0, 3, "2024-01-01"), (3, 1, 5, "Bo", "Fr", "NA", None, None, None)]
    _deliver(inbox, "orders-2-v1.csv", "9,Late,uk,Cup,1,1,")  # older than its correction
    _deliver(inbox, "again-3-v1.csv", "5,Bo,FR,NA,x,,")  # delivered twice
    _deliver(inbox, "orders-1-v2.csv", "3,Cy,uk,Cup,1,1,")
    second = ingest_order_files(spark, str(inbox), table, checkpoint, 2)
    assert sorted(r[:4] for r in map(tuple, second.collect())) == [(1, 2, 3, "Cy"), (3, 1, 5, "Bo")]
