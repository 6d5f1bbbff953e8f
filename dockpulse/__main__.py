import sys

from dockpulse.cli import main

sys.exit(main())
