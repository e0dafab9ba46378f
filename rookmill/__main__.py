from rookmill.cli import main

if __name__ == "__main__":
    main()
