"""The operators that number, sort or write files give the same rows when shuffle output vanishes under them."""

from concurrent.futures import ThreadPoolExecutor

from starwake.llm import queries
from tests.support.failures import losing_shuffle_output
from tests.support.rows import collect_sorted_tuples

ORDERED_QUERIES = (
    queries.source_mix,
    queries.packed_pieces,
    queries.deduplicated_lines,
    queries.warc_round_trip,
    queries.token_file_index,
)


def test_lost_shuffle_output_changes_no_row(spark, spread, folders):
    def results(session) -> list[list[tuple]]:
        with ThreadPoolExecutor(len(ORDERED_QUERIES)) as pool:
            return list(
                pool.map(
                    lambda query: collect_sorted_tuples(
                        query(session, folders["sample"])
                    ),
                    ORDERED_QUERIES,
                )
            )

    with losing_shuffle_output(spark):
        disturbed = results(spread)
    for query, found, expected in zip(ORDERED_QUERIES, disturbed, results(spark)):
        assert found == expected, query.__name__
