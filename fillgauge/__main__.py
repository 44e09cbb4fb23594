from fillgauge.cli import main

main()
