from closepass.cli import main

main()
