from tests.support.fixtures import (
    as_if_large,
    data_dir,
    empty_dir,
    folders,
    odd_dir,
    spark,
    warehouse,
)

__all__ = [
    "as_if_large",
    "data_dir",
    "empty_dir",
    "folders",
    "odd_dir",
    "spark",
    "warehouse",
]
