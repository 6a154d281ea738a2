import os
from pathlib import Path

import pytest


@pytest.fixture(scope="session")
def tokenizer_file():
    """The text of a tokenizer file by name."""
    return lambda name: Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


@pytest.fixture(scope="session")
def odd_texts():
    """Made-up texts with every kind of white space, scripts, symbols and special strings."""
    return [
        None,
        "",
        " ",
        "\n\n",
        "a",
        "It's  two spaces\nand lines \n here ",
        " leading and trailing\t",
        "x y  wide z\x0b\x0c w \x85 end\x1c.",
        "Größe ΣΑΣ naïve é 日本語 🙂🙂 ½ ١٢",
        "<|endoftext|> not <|startoftext|>the end<|endoftext|>",
        "word " * 3000,
        "unbroken" * 2000,
        "It's  two spaces\nand lines \n here ",
        "100,000.50 && ## don't I'll WE'RE \r\n\r\n\ttabs",
    ]
