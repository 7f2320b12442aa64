"""Run slow, independent test cases concurrently, since small Spark jobs spend most of their time waiting."""

from concurrent.futures import ThreadPoolExecutor


def run_concurrent_subtests(subtests, check, cases):
    """Run ``check`` on each case in a thread pool and report each result as a subtest."""
    with ThreadPoolExecutor(6) as pool:
        futures = [pool.submit(check, case) for case in cases]
    for case, future in zip(cases, futures, strict=True):
        with subtests.test(getattr(case, "__name__", str(case))):
            future.result()
