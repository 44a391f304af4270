"""Small corpora for the tests; every text here is made up."""

WORDS = "alpha bravo charlie delta echo foxtrot golf hotel india juliet kilo lima mike november oscar papa".split()

ODD_TEXTS = [
    None,
    "",
    " ",
    "   ",
    "\n\n",
    "a",
    "one two three",
    "  two  spaces   and \t tabs \r\n and\x0bmore\x0c ",
    "ÀÉ straße ÇA été œuvre — “quoted” …",
    "漢字かな交じり文 ελληνικά العربية",
    "▁marked▁ ▁▁text ▁",
    "emoji 👩‍👩‍👧 flags 🇩🇪 ​ zero width",
    "<s> </s> <unk> <|endoftext|> tokens in text",
    "x" * 5000,
    "ab " * 3000,
    "\x00 nul \x00\x00 bytes",
    "It's we'll I'd they're 12345 67 !!! ??? ...",
    " ".join(WORDS),
    "Shared line number one here\nown " + "\n".join(WORDS),
    "own first\n  SHARED line number one HERE \nlast",
    "shared LINE number one here",
]


def rows() -> list[tuple[int, str | None]]:
    """Odd texts, each under its own id, with some of them copied."""
    return list(enumerate(ODD_TEXTS + ODD_TEXTS[-6:], start=3))
