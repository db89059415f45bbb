"""Load byte-level BPE vocabularies from rank files."""

import base64
import os
from pathlib import Path

DEFAULT_RANK_FILE = "byte_bpe_50k.tiktoken"


def read_ranks(path: str | None = None) -> dict[bytes, int]:
    """Read the token-to-id mapping. Ids are also BPE merge ranks: lower ranks merge first.

    Each line holds a Base64-encoded token and its rank. Defaults to the 50,000-token file in
    ``TOKENIZER_DIR``. The file is only read on the driver, not on executors.
    """
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE)
    lines = (line.split() for line in file.read_bytes().splitlines() if line.strip())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(
            f"{file} is not a byte-level vocabulary: it lacks single bytes"
        )
    return ranks
