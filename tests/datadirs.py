"""Where the test tables are: the folder named by TEST_DATA_DIR."""

import os
from pathlib import Path


def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])
