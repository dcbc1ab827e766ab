from shelflink.cli import get_module_jobs, main
from shelflink.llm import queries

if __name__ == "__main__":
    main(
        commands=get_module_jobs(queries),
        description="Filter, deduplicate, score and format a text corpus.",
    )
