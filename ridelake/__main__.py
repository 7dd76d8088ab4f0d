import sys

from ridelake.cli import main

sys.exit(main())
