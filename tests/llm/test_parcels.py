import numpy as np
import pyarrow as pa
import pytest

from flatlake.llm import parcels
from flatlake.llm.parcels import PARCELS, ShuffleExchange

NUMBER_SCHEMA = pa.schema({"number": pa.int64()})
FLAG_SCHEMA = pa.schema({"flag": pa.bool_()})


def received_by_address(
    spark, exchange: ShuffleExchange, sent: list[pa.Table], combine=None
) -> dict[int, pa.Table]:
    grouped = exchange.deliver(spark.createDataFrame(pa.concat_tables(sent)), combine)
    received = grouped.applyInArrow(lambda group: group, PARCELS).toArrow()
    addresses = received["address"].to_numpy()
    return {
        address: received.filter(addresses == address)
        for address in set(addresses.tolist())
    }


@pytest.mark.parametrize("fan_out", [3, 4, 11])
def test_shuffle_preserves_record_order_for_any_fan_out(spark, monkeypatch, fan_out):
    monkeypatch.setattr(parcels, "FAN_OUT", fan_out)
    exchange = ShuffleExchange(11, NUMBER_SCHEMA, FLAG_SCHEMA)
    numbers = np.arange(100)[::-1]
    senders = [40, 0, 7, 1]
    sent = [
        exchange.pack(
            pa.table([numbers + 100 * sender], schema=NUMBER_SCHEMA),
            numbers % 11,
            sender,
        )
        for sender in senders
    ]
    sent += [exchange.pack(pa.table([[True]], schema=FLAG_SCHEMA), np.array([10]), 2)]
    sent += [exchange.pack(FLAG_SCHEMA.empty_table(), np.array([], int), 3)]
    assert max(map(len, sent)) <= fan_out

    received = received_by_address(spark, exchange, sent)
    assert set(received) == set(range(11))
    for address, group in received.items():
        records, record_senders = exchange.unpack(group, NUMBER_SCHEMA)
        expected = [
            (sender, number + 100 * sender)
            for sender in sorted(senders)
            for number in numbers[numbers % 11 == address]
        ]
        assert list(zip(record_senders, records["number"].to_pylist())) == expected
        assert len(exchange.unpack(group, FLAG_SCHEMA)[0]) == (address == 10)


@pytest.mark.parametrize("fan_out", [3, 4, 11])
def test_records_from_one_sender_stay_in_one_batch(spark, monkeypatch, fan_out):
    monkeypatch.setattr(parcels, "FAN_OUT", fan_out)
    exchange = ShuffleExchange(11, NUMBER_SCHEMA, FLAG_SCHEMA)
    flagged = {5, 13, 18}
    sent = [
        exchange.pack(pa.table([[sender]], schema=NUMBER_SCHEMA), np.array([6]), sender)
        for sender in range(20)
    ]
    sent += [
        exchange.pack(pa.table([[True]], schema=FLAG_SCHEMA), np.array([6]), sender)
        for sender in flagged
    ]

    batches = list(exchange.batches(received_by_address(spark, exchange, sent)[6], 1))
    senders_by_batch = [
        exchange.unpack(batch, NUMBER_SCHEMA)[1].tolist() for batch in batches
    ]
    assert len(batches) > 1
    assert sorted(sender for senders in senders_by_batch for sender in senders) == list(
        range(20)
    )
    assert [set(exchange.unpack(batch, FLAG_SCHEMA)[1]) for batch in batches] == [
        flagged & set(senders) for senders in senders_by_batch
    ]


def test_relay_combiner_pre_aggregates_records_for_hot_address(spark, relayed):
    exchange = ShuffleExchange(9, NUMBER_SCHEMA)

    def sum_numbers(group: pa.Table) -> tuple[pa.Table, np.ndarray]:
        return pa.table(
            [[exchange.unpack(group, NUMBER_SCHEMA)[0]["number"].to_numpy().sum()]],
            schema=NUMBER_SCHEMA,
        ), np.array([4])

    sent = [
        exchange.pack(pa.table([[1]], schema=NUMBER_SCHEMA), np.array([4]), sender)
        for sender in range(90)
    ]
    (received,) = received_by_address(spark, exchange, sent, sum_numbers).values()
    assert exchange.unpack(received, NUMBER_SCHEMA)[0]["number"].to_pylist() == [
        30,
        30,
        30,
    ]
