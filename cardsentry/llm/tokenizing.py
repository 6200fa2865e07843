"""Token ids of whole texts from a byte-level BPE vocabulary file."""

from __future__ import annotations

import functools
import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cardsentry.llm.words import gather_runs, text_chunks

SPACE_MARK = "Ġ"  # how byte-level vocabularies spell a leading space


def byte_vocabulary(folder: str | None = None) -> str:
    """Path of the byte-level vocabulary in a folder of tokenizer files, by default the one in TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class TextEncoder:
    """Encodes Arrow text columns, each distinct space-separated piece once.

    The vocabulary's split pattern always starts a new token at a space that
    stands before a visible character, so " piece" has the same ids in every
    text. Texts with white space after a space are encoded whole instead.
    Strings of special tokens are read as ordinary text.
    """

    def __init__(self, path: str, max_known: int = 450_000):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        size = self.tokenizer.get_vocab_size()
        self.starts_piece = np.array([(self.tokenizer.id_to_token(i) or "").startswith(SPACE_MARK) for i in range(size)])
        self.max_known = max_known
        self._forget()

    def _forget(self) -> None:
        self.known, self.ids, self.sizes = pa.array([], pa.string()), np.zeros(0, "<u4"), np.zeros(0, np.int64)
        self.met = np.zeros(0, np.int32)  # how many calls had each known piece, since the last time that some were forgotten

    def _forget_rare(self) -> None:
        """Keep the pieces that were met more than once: most others never come back."""
        kept = np.flatnonzero(self.met > 1)
        self.ids = self.ids[gather_runs((np.cumsum(self.sizes) - self.sizes)[kept], self.sizes[kept])]
        self.known, self.sizes, self.met = self.known.take(pa.array(kept)), self.sizes[kept], np.zeros(len(kept), np.int32)

    def _whole(self, texts: pa.Array, max_bytes: int = 250_000) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the texts as they are. The library's results take some hundred bytes a token, so few are held at once."""
        ids, sizes = [np.zeros(0, "<u4")], []
        for _, some in text_chunks(texts, max_bytes):
            for x in self.tokenizer.encode_batch_fast(some.to_pylist(), add_special_tokens=False):
                ids.append(np.array(x.ids, "<u4"))
                sizes.append(len(ids[-1]))
        return np.concatenate(ids), np.array(sizes, np.int64)

    def _spaced(self, pieces: pa.Array, group: int = 64) -> tuple[np.ndarray, np.ndarray]:
        """Ids of " piece" for each piece; joined, as only the first token of each starts with a space."""
        spaced = pc.binary_join_element_wise("", pieces, " ")
        cuts = pa.array([*range(0, len(pieces), group), len(pieces)], pa.int32())
        ids, _ = self._whole(pc.binary_join(pa.ListArray.from_arrays(cuts, spaced), ""))
        return ids, np.diff(np.flatnonzero(self.starts_piece[ids]), append=len(ids))

    def _learn(self, pieces: pa.Array) -> np.ndarray:
        """Places of the pieces in `known`, after adding those that are new."""
        places = pc.index_in(pieces, value_set=self.known)
        if places.null_count:
            if len(self.known) + places.null_count > self.max_known:
                self._forget_rare()
                places = pc.index_in(pieces, value_set=self.known)
                if len(self.known) + places.null_count > self.max_known:
                    self._forget()
                    places = pc.index_in(pieces, value_set=self.known)
            new = pieces.filter(places.is_null())
            ids, sizes = self._spaced(new)
            places = pc.fill_null(places, 0).to_numpy(zero_copy_only=False) + np.where(
                places.is_null(), len(self.known) + np.cumsum(places.is_null()) - 1, 0)
            self.known = pa.concat_arrays([self.known, new])
            self.ids, self.sizes = np.concatenate((self.ids, ids)), np.concatenate((self.sizes, sizes))
            self.met = np.concatenate((self.met, np.zeros(len(new), np.int32)))
        else:
            places = places.to_numpy(zero_copy_only=False)
        self.met[places] += 1
        return places

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts (no nulls), one text after the other, and each text's number of ids."""
        split = pc.split_pattern(texts, " ")
        flat, bounds = split.flatten(), split.offsets.to_numpy() - split.offsets[0].as_py()
        later = np.ones(len(flat), bool)
        later[bounds[:-1]] = False  # a text's first piece has no space before it
        coded = flat.filter(pa.array(later)).dictionary_encode()
        codes, pieces = coded.indices.to_numpy(zero_copy_only=False), coded.dictionary
        odd = pc.or_(pc.equal(pieces, ""), pc.utf8_is_space(pc.utf8_slice_codeunits(pieces, 0, 1)))
        odd = odd.to_numpy(zero_copy_only=False)
        places = np.zeros(len(pieces), np.int64)
        places[~odd] = self._learn(pieces.filter(pa.array(~odd)))

        rows = np.repeat(np.arange(len(texts)), np.diff(bounds))
        whole = np.zeros(len(texts), bool)
        whole[rows[later][odd[codes]]] = True
        first = pc.if_else(pa.array(whole), texts, flat.take(pa.array(bounds[:-1])))
        first_ids, first_sizes = self._whole(first)

        starts, lengths = np.empty(len(flat), np.int64), np.empty(len(flat), np.int64)
        starts[later] = (np.cumsum(self.sizes) - self.sizes)[places[codes]] if len(self.sizes) else 0
        lengths[later] = self.sizes[places[codes]] if len(self.sizes) else 0
        lengths[later & whole[rows]] = 0
        starts[~later] = len(self.ids) + np.cumsum(first_sizes) - first_sizes
        lengths[~later] = first_sizes
        ids = np.concatenate((self.ids, first_ids))[gather_runs(starts, lengths)]
        return ids, np.diff(np.concatenate(([0], np.cumsum(lengths)))[bounds])


@functools.lru_cache(maxsize=2)
def encoder(path: str) -> TextEncoder:
    """The worker process's encoder for a vocabulary file, kept between tasks."""
    return TextEncoder(path)


def with_end_id(ids: np.ndarray, lengths: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """The same texts with `end_id` after each."""
    return np.insert(ids, np.cumsum(lengths), end_id).astype("<u4"), lengths + 1
