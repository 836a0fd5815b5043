from stallbook.cli import main

main()
