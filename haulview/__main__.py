"""Entry point for ``python -m haulview``; this file can also be passed to ``spark-submit``."""

from haulview.cli import main

raise SystemExit(main())
