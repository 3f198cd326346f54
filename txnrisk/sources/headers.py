"""CSV files of one folder grouped by their own headers."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameReader

#: Headers read side by side.
PARALLELISM = 16


def read_by_header(reader: Callable[[], DataFrameReader], path: str, blank: str,
                   load: Callable[[list[str], str | list[str]], DataFrame]) -> DataFrame:
    """Load a CSV file or folder whose files may order their columns differently.

    Spark takes the header of one file for a whole folder.  Here the header
    line of each file is read first, and files with equal headers are loaded
    together: ``load(names, files)`` returns their rows with the same columns
    for every header.  ``reader`` makes a reader that expects headers, and
    ``blank`` names the column of a blank header cell.
    """
    whole = reader().csv(path)
    files = [unquote(file) for file in whole.inputFiles()]
    with ThreadPoolExecutor(PARALLELISM) as pool:
        headers = list(pool.map(lambda file: tuple(reader().csv(file).columns), files))
    groups: dict[tuple[str, ...], list[str]] = {}
    for header, file in zip(headers, files):
        if header:  # an empty file has none
            groups.setdefault(header, []).append(file)
    if len(groups) < 2:
        groups = {next(iter(groups), tuple(whole.columns)): path}
    parts = [load([blank if name == f"_c{k}" else name for k, name in enumerate(header)], group)
             for header, group in groups.items()]
    return reduce(DataFrame.union, parts)
