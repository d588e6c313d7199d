from tests.llm.support import write_corpus
from tests.support import collect_rows
from tickloom.llm.__main__ import main


def test_writes_report_to_new_table(spark, tmp_path):
    folder = write_corpus(
        tmp_path, pages=[(1, None, "<nav>Home</nav><article>Hello</article>")]
    )
    main(["main-text", "--from", folder, "--to", f"{tmp_path}/report"], spark)
    assert collect_rows(spark.read.parquet(f"{tmp_path}/report")) == [
        (1, None, "Hello", 5)
    ]
