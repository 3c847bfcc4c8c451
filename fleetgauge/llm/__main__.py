"""Runs the command line, as ``python -m fleetgauge.llm`` or through ``spark-submit``."""

from fleetgauge.llm.cli import main

raise SystemExit(main())
