from tenorline.cli import main

raise SystemExit(main())
