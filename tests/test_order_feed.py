"""JSON order lines are parsed strictly, and invalid lines are quarantined."""

from tests.brute_force import parse_line
from tests.shops import bag, read_table
from tillwork.loading.jobs import ingest_order_files
from tillwork.sources.commits import TableSet
from tillwork.streaming.orders import stream_order_ingest


def test_batch_ingest_matches_strict_reference_parser(any_shop, tmp_path):
    session, data_dir = any_shop
    lines = [
        (*line, *parse_line(line[2])) for line in read_table(data_dir, "order_feed")
    ]
    result_df = ingest_order_files(session, data_dir, output=tmp_path)
    assert bag(result_df) == bag((*line[:2], *line[3:]) for line in lines)

    tables = TableSet(session, tmp_path)
    valid_rows = [(*line[:2], *line[4:]) for line in lines if line[3] == "ok"]
    assert bag(tables.read("feed_orders")) == bag(valid_rows)
    assert bag(tables.read("quarantined_lines")) == bag(
        line for line in lines if line[3] != "ok"
    )


def test_stream_ingest_deduplicates_valid_records_and_quarantines_invalid(
    any_shop, tmp_path
):
    session, data_dir = any_shop
    lines = {line: parse_line(line[2]) for line in read_table(data_dir, "order_feed")}
    valid_lines = {
        line for line, parsed in lines.items() if parsed[0] == "ok" and parsed[-1] >= 1
    }
    result_df = stream_order_ingest(session, data_dir, output=tmp_path)
    assert bag(result_df) == bag({lines[line][1:] for line in valid_lines})
    quarantined_df = TableSet(session, tmp_path).read("quarantined_lines")
    assert bag(quarantined_df.drop("reason")) == bag(lines.keys() - valid_lines)
