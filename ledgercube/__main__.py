"""``python -m ledgercube``: the command line (see ``ledgercube.cli``)."""

import sys

from ledgercube.cli import main

sys.exit(main())
