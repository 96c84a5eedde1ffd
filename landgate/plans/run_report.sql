-- One readable row per distinct run record.
WITH r AS (SELECT DISTINCT * FROM run_records),
x AS (SELECT *, errors['PipelineExecution'] AS e FROM r)
SELECT entity, batch_id, strptime(recorded_at, '%Y-%m-%d %H:%M:%S') AS run_at, duration,
       coalesce(e <> 'No errors', true) AS failed,
       operation_metrics['numOutputRows'] AS num_output_rows, operation_metrics['numDeletedRows'] AS num_deleted_rows,
       operation_metrics['numRowsUpdated'] AS num_rows_updated, operation_metrics['numRowsInserted'] AS num_rows_inserted,
       operation_metrics['numRows'] AS num_rows,
       coalesce(errors['dataProcessing'], errors['DataProcessing']) AS data_error, e AS execution_error,
       CASE WHEN e = 'No errors' THEN NULL
            WHEN CASE WHEN json_valid(e) THEN json_type(e) = 'OBJECT' ELSE false END THEN e ->> 'message' ELSE e END AS error_message
FROM x
