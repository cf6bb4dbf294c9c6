import os

import pytest

from ledgerwatch.sources.dataset import read_pulls
from ledgerwatch.sources.landing import read_landing_folder
from tests.support import assert_same_rows, write_landing_files, make_pull, record


def test_landing_folder_returns_same_rows_as_table(spark, tmp_path):
    # The second file is intentionally corrupt.
    files = [
        make_pull(record(data="é"), wallet="a b+c%"),
        ("B_20250331T180000Z.json.tmp", "[{\n"),
    ]
    files += [
        make_pull(record(), wallet="_x"),
        (".partial", "["),
        ("up._COPYING_", "["),
        ("_a=b", "1"),
    ]
    files += [(make_pull(wallet="empty")[0], ""), ("_SUCCESS", "")]
    nested_files = [make_pull(record(), wallet="nested"), ("blank", "")]
    write_landing_files(
        write_landing_files(tmp_path / "landing", *files) / "_old", *nested_files
    )
    assert_same_rows(read_pulls(spark, str(tmp_path)), files + nested_files)


def test_selected_files_are_read_regardless_of_modification_time(spark, tmp_path):
    def skip_first_files(skip_count):
        return lambda df: df.filter(
            ~df.file_name.isin([name for name, _ in files[:skip_count]])
        )

    files = [
        make_pull(record(), wallet=wallet)
        for wallet in ("known", "_known", "new", "restored")
    ]
    landing_dir = write_landing_files(tmp_path / "landing", *files)
    os.utime(landing_dir / files[3][0], (0, 0))
    for skip_count in (2, 4):
        assert_same_rows(
            read_landing_folder(spark, landing_dir, skip_first_files(skip_count)),
            files[skip_count:],
        )
