import pytest

from flatlake.plans import refresh
from flatlake.plans.collection.jobs import read_fetched_pages
from flatlake.sources.store import ListingStore
from flatlake.sources.tables import read_table


class FailingStore(ListingStore):
    """A store that simulates a job interruption between the site_a and site_b appends."""

    def append(self, batch, name="batch"):
        if name.endswith("site_b"):
            raise InterruptedError
        return super().append(batch, name)


def stop(*_):
    raise InterruptedError


def test_refresh_resumed_twice_matches_uninterrupted_run(
    spark, data_root, vocabulary, tmp_path, monkeypatch
):
    data_dir = str(data_root / "sf0.001")
    store = ListingStore(spark, str(tmp_path / "store"))
    store.replace(read_table(spark, data_dir, "raw_listings"))

    def run(store):
        return refresh.run_refresh(
            read_fetched_pages(spark, data_dir),
            vocabulary,
            store,
            str(tmp_path / "out"),
            "day",
        )

    with pytest.raises(InterruptedError):
        run(FailingStore(spark, store.path))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(refresh, "build_warehouse", stop)
        run(store)
    with monkeypatch.context() as patch:
        patch.setattr(refresh, "run_full_cleaning", stop)
        resumed_rows = run(store).collect()

    assert sum(row.collected_listings for row in resumed_rows) > 0
    assert set(resumed_rows) == set(
        refresh.refresh_pages_to_warehouse(spark, data_dir).collect()
    )
    assert store.read().count() == store.read().select("batch_seq").distinct().count()
