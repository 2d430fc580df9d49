import pickle
from io import BytesIO

import pytest
from pyspark.serializers import CloudPickleSerializer

from closepass.llm import (
    byte_bpe,
    language_model,
    line_census,
    mixing,
    suffix_dedup,
    warc,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    write_data_folder,
    read_sample_table,
    table,
)


class ExecutorUnpickler(pickle.Unpickler):
    def find_class(self, module, name):
        assert not module.startswith(
            "closepass"
        ), f"An executor would have to import {module}.{name}"
        return (
            (lambda *_: None)
            if module == "pyspark.core.broadcast"
            else super().find_class(module, name)
        )


@pytest.fixture(autouse=True)
def tasks_need_no_installed_package(monkeypatch):
    """Check that every task unpickles without the package, which local workers can import but a cluster may lack."""
    original_dumps = CloudPickleSerializer.dumps

    def dump_and_load(serializer, command):
        ExecutorUnpickler(
            BytesIO(pickled := original_dumps(serializer, command))
        ).load()
        return pickled

    monkeypatch.setattr(CloudPickleSerializer, "dumps", dump_and_load)


@pytest.fixture(autouse=True)
def batches_are_cut_into_many_pieces(monkeypatch):
    """Reduce the chunk sizes, normally a few megabytes, so that the small test corpora also cross chunk boundaries."""
    for module in (byte_bpe, language_model, line_census, mixing, suffix_dedup, warc):
        monkeypatch.setattr(module, "_BYTES_AT_ONCE", 20_000)
    monkeypatch.setattr(byte_bpe, "_ITEMS_AT_ONCE", 1000)
    monkeypatch.setattr(language_model, "_MAX_WAITING_COUNTS", 10_000)
    monkeypatch.setattr(language_model, "_BYTES_PER_BLOCK", 500_000)
    monkeypatch.setattr(language_model, "_TOKENS_PER_SHARD", 10_000)
    monkeypatch.setattr(line_census, "_LINES_PER_SENDING", 1000)
    monkeypatch.setattr(suffix_dedup, "_SNIPPETS_PER_SENDING", 1000)


@pytest.fixture(scope="session")
def corpus(sample_dir):
    """Build a corpus of realistic documents, followed by each edge-case text twice and one very long text."""
    sample = read_sample_table(sample_dir).sort_by("doc_id")
    texts = sample["text"].to_pylist()
    edge_cases = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        " ".join(text[::-1] for text in texts[:150]),
    ]
    return table(
        texts + edge_cases, sample["source"].to_pylist() + [None] * len(edge_cases)
    )


@pytest.fixture(scope="session")
def corpus_texts(corpus):
    return corpus["text"].to_pylist()


@pytest.fixture(scope="session")
def corpus_dir(corpus, tmp_path_factory):
    return write_data_folder(tmp_path_factory.mktemp("corpus"), documents=corpus)
