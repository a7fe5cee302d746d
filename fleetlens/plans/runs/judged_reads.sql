-- Every status read once, with its stuck and crashed containers and their descriptions.
WITH hits AS (
    SELECT *,
        [
            c FOR c IN list_concat(container_statuses, init_container_statuses, [])
            IF c.state.waiting.reason IN (
                'CreateContainerConfigError', 'CreateContainerError', 'ImagePullBackOff',
                'ErrImagePull', 'InvalidImageName', 'CrashLoopBackOff')
        ] AS stuck,
        [c FOR c IN coalesce(container_statuses, []) IF c.state.terminated.exit_code <> 0]
            AS crashed
    FROM observations
    QUALIFY row_number() OVER (PARTITION BY run_id, seq) = 1
)
SELECT *,
    epoch_us(observed_at) - epoch_us(wait_started_at) AS waited_us,
    coalesce(phase IN ('Failed', 'Succeeded'), false) AS is_terminal,
    coalesce(phase = 'Failed', false) OR len(crashed) > 0 AS failed,
    CASE WHEN len(stuck) > 0 THEN array_to_string([
        concat(coalesce(c.name, '<unknown>'), ' reason=', c.state.waiting.reason, ' message=',
            regexp_replace(c.state.waiting.message,
                '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g'))
        FOR c IN stuck
    ], '; ') END AS fatal_detail,
    CASE WHEN failed THEN coalesce(array_to_string([
        concat(coalesce(c.name, '<unknown>'), '=exit_code:', c.state.terminated.exit_code,
            ' reason:', c.state.terminated.reason, ' message:',
            regexp_replace(c.state.terminated.message,
                '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g'))
        FOR c IN crashed
    ], '; '), '') END AS exit_detail
FROM hits
