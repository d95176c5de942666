import re
from importlib.resources import files

from spokehouse.llm.queries import read_table
from spokehouse.llm.warc.writing import write_packages
from tests.llm.corpora import tokenizer_file


def test_readme_example_converts_archives_to_shards_of_packed_sequences(
    spark, small_exports, tmp_path
):
    example = re.findall(
        "```python\n(.*?)```",
        (files("spokehouse.llm") / "README.md").read_text(),
        re.DOTALL,
    )[-1]
    paths = {"archives": f"{tmp_path}/archives", "output": f"{tmp_path}/shards"}
    write_packages(read_table(spark, small_exports, "pages"), paths["archives"])
    exec(
        example,
        {
            "spark": spark,
            "tokenizer_file": tokenizer_file("word_bpe_49k.json"),
            **paths,
        },
    )
    lengths = [
        len(row.ids) // 4 for row in spark.read.parquet(paths["output"]).collect()
    ]
    assert max(lengths) == 4096 and sum(lengths) > 4096 * (len(lengths) - 2)
