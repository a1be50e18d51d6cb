import sys

from chaintally.cli import main

sys.exit(main())
