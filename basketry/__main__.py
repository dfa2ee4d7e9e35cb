"""Entry point for ``python -m basketry``."""

from basketry.cli import main

raise SystemExit(main())
