from featurekiln.cli import main

main()
