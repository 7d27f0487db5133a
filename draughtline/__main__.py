"""Entry point for ``python -m draughtline``."""

from draughtline.cli import main

main()
