"""``python -m tally``: see :mod:`tally.cli`."""

import sys

from tally.cli import main

sys.exit(main())
