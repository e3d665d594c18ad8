"""Token ids of texts, from a byte-level vocabulary file.

The vocabulary is a JSON file of the ``tokenizers`` library. Its ids are
computed by ``tiktoken`` over the same merges, which gives the same ids several
times faster. A special token written out in a text becomes its id, as that
library does by default.
"""

from __future__ import annotations

import json
import os

import numpy as np
import tiktoken

from lablake.sources.shipping import ship_package

ship_package()

#: How this vocabulary family cuts a text before merging bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

VOCABULARY_FILE = "byte_bpe_50k.json"


def vocabulary_json(folder: str | None = None) -> str:
    """The vocabulary file's contents, read where the job starts and sent along with its tasks."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE), encoding="utf-8") as file:
        return file.read()


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in the file: itself if printable, else one from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def encoder(vocabulary: str) -> tiktoken.Encoding:
    spec, letters = json.loads(vocabulary), _byte_letters()
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    ranks = {bytes(letters[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("vocabulary", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)


def token_ids(encoding: tiktoken.Encoding, text: str | None, end_id: int | None = None) -> np.ndarray:
    """Ids of a text as unsigned 32-bit numbers; a null text is an empty one."""
    ids = encoding.encode_to_numpy(text or "", allowed_special="all").astype(np.uint32)
    return ids if end_id is None else np.append(ids, np.uint32(end_id))


def sequence_base() -> int:
    """The first sequence id of this task; ids of different tasks never meet, and a rerun task repeats its own."""
    from pyspark import TaskContext

    return TaskContext.get().partitionId() << 40


def packed_in_windows(pieces, pack, size: int, full: float = 0.97):
    """Pack a stream of pieces window by window, so that a task holds ``size`` pieces at most.

    ``pack`` turns a list of pieces into (share filled, bin) pairs. Bins that
    are not full go back into the next window; the last window keeps them all.
    """
    waiting: list = []
    for piece in pieces:
        waiting.append(piece)
        if len(waiting) >= size:
            filled = sorted(pack(waiting), key=lambda b: -b[0])
            # At least half of the bins leave, so that the window always gets room.
            done = max(len(filled) // 2, sum(share >= full for share, _ in filled))
            yield from (b for _, b in filled[:done])
            waiting = [p for _, b in filled[done:] for p in b]
    yield from (b for _, b in pack(waiting))
