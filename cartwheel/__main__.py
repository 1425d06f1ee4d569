from cartwheel.cli import main

raise SystemExit(main())
