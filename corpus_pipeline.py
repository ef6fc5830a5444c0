"""Convert raw documents into packed training sequences. See ``starwake.llm.recipe`` for the stages and settings."""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from starwake.llm import recipe
from starwake.session import build_session

STAGES: list[tuple[str, recipe.Stage]] = [
    ("toxicity", recipe.drop_toxic),
    ("line_dedup", recipe.drop_repeated_lines),
    ("simhash_near_dedup", recipe.drop_near_copies),
    ("source_mixing", recipe.mix_sources),
    ("packing", recipe.pack_for_training),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Clean, mix and pack the ``documents`` table in ``sf_dir``, returning the packed chunks with their token IDs."""
    return recipe.run_stages(spark, sf_dir, [stage for _, stage in STAGES])


if __name__ == "__main__":
    parser = ArgumentParser(description="Clean, mix and pack a corpus for training.")
    parser.add_argument(
        "tables", help="a folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the packed pieces")
    args = parser.parse_args()
    run(build_session(), args.tables).write.parquet(args.output)
