"""Words have equal hashes where they are equal, wherever they stand."""

from casetide.llm.word_hashes import word_hashes


def test_equal_words_and_only_they_have_equal_hashes():
    texts = [b"", b" ", b"a", b"\ta b\x0b\x0ca  \r\n", b"ab ba a\x00 \x00a \x00 a", "é é naïve   a".encode(), b"x" * 300 + b" " + b"x" * 301 + b" x",
             b" ".join(b"%d" % k for k in range(50_000))]
    found = {}
    for text in texts:
        hashes = word_hashes(text).tolist()
        assert len(hashes) == len(text.split())
        for word, value in zip(text.split(), hashes, strict=True):
            assert found.setdefault(word, value) == value
    assert len(set(found.values())) == len(found)
