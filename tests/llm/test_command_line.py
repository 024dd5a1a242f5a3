from coppice import __main__ as command_line
from coppice.llm import queries
from coppice.llm.__main__ import main
from coppice.llm.token_store import TokenStore
from coppice.sources.tables import load_table
from tests.support import data_folder, read_sample


def test_every_operator_has_a_job():
    assert len(command_line.find_jobs([queries])) == 10


def test_token_store_written_by_cli_can_be_reopened(
    spark, monkeypatch, tmp_path, library_ids
):
    monkeypatch.setattr(command_line, "build_session", lambda master: spark)
    store_path = f"{tmp_path}/store"
    listing_path = f"{tmp_path}/listing"
    main(
        [
            "stored_token_ids",
            "--data",
            data_folder("sf0.001"),
            "--output",
            store_path,
            "--save",
            listing_path,
        ]
    )
    docs = read_sample("documents").to_pylist()
    assert load_table(spark, listing_path).count() == len(docs)
    token_ids = TokenStore.open(spark, store_path).get(docs[3]["doc_id"])
    assert token_ids.tolist() == [*library_ids(docs[3]["text"]), queries.STORED_END_ID]
