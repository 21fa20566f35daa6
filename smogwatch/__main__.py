"""``python -m smogwatch``: see ``smogwatch.cli``."""

import sys

from smogwatch.cli import main

sys.exit(main())
